"""Export the star schema as TSV files that a relational database can bulk-load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, get, lit, split

from reelmart.model.star import (
    BRIDGE_TITLE_GENRE,
    DIM_TITLE,
    FACT_FILM_VERSION,
    STAR_TABLES,
)
from reelmart.model.warehouse import Warehouse
from reelmart.operators.joins import spread_join
from reelmart.plans.incremental import require_star
from reelmart.runtime.frames import union_all
from reelmart.sources import tsv
from reelmart.sources.layer import Layer, Snapshot
from reelmart.sources.tables import Table

# Internal columns used only to maintain the stored star schema.
_EXCLUDED_COLUMNS = {
    DIM_TITLE.name: ("year",),
    FACT_FILM_VERSION.name: ("event_id", "fact_decade"),
}


def exported_columns(table: Table) -> list[str]:
    return [
        name
        for name in table.columns
        if name not in _EXCLUDED_COLUMNS.get(table.name, ())
    ]


def export_star(warehouse: Warehouse, output: Layer) -> Snapshot:
    """Write a folder of TSV files for each table in one published snapshot, replacing any previous export."""
    star = warehouse.published_star()
    require_star(star.tables)
    with output.release(empty=True) as release:
        tsv_dfs = {
            table.name: tsv.encode(star.read(table).select(exported_columns(table)))
            for table in STAR_TABLES
        }
        release.replace_all(
            (Table.like(name, df, format="text"), df) for name, df in tsv_dfs.items()
        )
    return release


def exported_folders(export: Snapshot) -> dict[str, str]:
    """Return each table's export path in load order, with parent tables first."""
    return {
        table.name: f"{export.path}/{export.entry(table.name).folders[0]}"
        for table in STAR_TABLES
    }


def resolve_exported_lines(export: Snapshot) -> DataFrame:
    """Return each exported line with ``resolved_text``, which drops its surrogate key and maps foreign keys to codes.

    Reads only the exported files, which shows that the export is self-contained.
    """

    def parse_table(table: Table) -> DataFrame:
        split_df = export.read(table.name).withColumn(
            "fields", split("line_text", "\t")
        )
        field_exprs = {
            name: get("fields", index)
            for index, name in enumerate(exported_columns(table))
        }
        return split_df.withColumns(field_exprs).drop("fields")

    def resolve_foreign_keys(table: Table) -> DataFrame:
        lines = parse_table(table)
        for fk in table.foreign_keys:
            codes = (
                parse_table(fk.parent)
                .select(exported_columns(fk.parent)[:2])
                .toDF(fk.column, "code")
            )
            lines = (
                spread_join(lines, codes, fk.column)
                .withColumn(fk.column, col("code"))
                .drop("code")
            )
        num_id_cols = 0 if table is BRIDGE_TITLE_GENRE else 1
        resolved_text = concat_ws("\t", *exported_columns(table)[num_id_cols:])
        return lines.select(
            lit(table.name).alias("table_name"),
            "line_text",
            resolved_text.alias("resolved_text"),
        )

    return union_all(map(resolve_foreign_keys, STAR_TABLES))
