"""Entity contracts and the rules declared over them.

A contract names an entity, the table that feeds it, its columns with their
declared (silver) types, its key and its required columns. Rules are small
immutable values; the quality operators turn a list of rules into a handful
of fused aggregations, so adding a rule never adds a scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

Layer = Mapping[str, DataFrame]
"""Entity name -> DataFrame, e.g. the eight tables of one layer."""


@dataclass(frozen=True)
class EntityContract:
    entity: str
    source_table: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def unique_check_name(self) -> str:
        if len(self.key) > 1:
            return f"{self.entity} composite PK unique"
        return f"{self.entity} PK unique"


@dataclass(frozen=True)
class RowRule:
    """A row passes when the SQL ``condition`` is true; false or NULL fails."""

    check_name: str
    entity: str
    condition: str
    details: str = ""


@dataclass(frozen=True)
class Reference:
    """Foreign key: every child row must find a parent with equal key."""

    check_name: str
    child: str
    child_columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]

    @property
    def details(self) -> str:
        child = ", ".join(self.child_columns)
        parent = ", ".join(self.parent_columns)
        return f"{self.child}({child}) -> {self.parent}({parent})"


@dataclass(frozen=True)
class KeySet:
    """A tuple of columns of one entity whose values are counted together."""

    name: str
    entity: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Suite:
    """Everything the quality and profiling operators need to know."""

    entities: tuple[EntityContract, ...]
    row_rules: tuple[RowRule, ...]
    references: tuple[Reference, ...]
    lineage_columns: tuple[str, ...] = ("_ingested_at", "_source_table")
    extras: Mapping[str, object] = field(default_factory=dict)

    def entity(self, name: str) -> EntityContract:
        for contract in self.entities:
            if contract.entity == name:
                return contract
        raise ValueError(f"no contract for entity {name!r}")

    @property
    def entity_names(self) -> list[str]:
        return [c.entity for c in self.entities]

    def not_null_rules(self) -> list[RowRule]:
        return [
            RowRule(f"{column} non-null", contract.entity, f"{column} IS NOT NULL",
                    f"{column} IS NOT NULL")
            for contract in self.entities
            for column in contract.required
        ]

    def key_sets(self) -> list[KeySet]:
        return [KeySet(c.unique_check_name, c.entity, c.key) for c in self.entities]
