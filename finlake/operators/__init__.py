"""Operators: functions from DataFrames to lazy DataFrames.

conform    projection onto the silver column contract
profiling  read-only profiles of source tables
quality    checks as reports, fused scans, the key census, the gate
reconcile  order totals vs lines, revenue across layers, counts, schemas
marts      the four revenue marts
insights   business questions over the marts
measures   dashboard datasets
monitoring order-total flags, monthly series, summary, alert, drill
"""
