"""finlake: a layered finance lakehouse on Spark DataFrames.

Raw order, line, customer, supplier and part feeds are profiled, landed as
bronze tables with lineage, conformed and validated into silver, aggregated
into revenue marts (gold), questioned, reconciled to the cent and monitored
for order totals that drift from their lines.

Every operator is a function from DataFrames to a lazy DataFrame; only the
jobs in :mod:`finlake.plans.jobs` run actions and write tables.
"""

__version__ = "0.1.0"
