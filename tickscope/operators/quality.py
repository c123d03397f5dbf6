"""Data-quality checks: declared column rules, uniqueness and foreign keys.

Each check is a narrow pass or a single aggregate, so it runs in one scan
with partial aggregation before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_constraints(df: DataFrame, rules: Sequence[tuple[str, Column]], key: str = "id") -> DataFrame:
    """Rows breaking at least one rule, with the broken rule names in rule order.

    ``rules`` pairs a rule name with a condition that is true when the row
    breaks it; a NULL condition breaks nothing.
    """
    parts = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    v = F.concat_ws(",", *parts)
    return df.select(key, v.alias("violations")).where(F.col("violations") != "")


def alert_rules() -> list[tuple[str, Column]]:
    """Declared rules of the alert table: type not NULL and exactly ABOVE or BELOW, target not NULL."""
    t = F.col("alert_type")
    return [
        ("alert_type_null", t.isNull()),
        ("alert_type_domain", t.isNotNull() & ~t.isin("ABOVE", "BELOW")),
        ("target_price_null", F.col("target_price").isNull()),
    ]


def exchange_rules(name_max: int = 100, url_max: int = 255) -> list[tuple[str, Column]]:
    """Declared rules of the venue table; lengths count characters, not bytes."""
    return [
        ("name_null", F.col("name").isNull()),
        ("name_length", F.char_length("name") > name_max),
        ("website_url_length", F.char_length("website_url") > url_max),
        ("api_endpoint_length", F.char_length("api_endpoint") > url_max),
    ]


def collection_log_rules() -> list[tuple[str, Column]]:
    """Declared rules of the collection log: a time, a status of SUCCESS, FAILED or PARTIAL, a non-negative count."""
    status = F.col("status")
    return [
        ("collection_time_null", F.col("collection_time").isNull()),
        ("status_null", status.isNull()),
        ("status_domain", status.isNotNull() & ~status.isin("SUCCESS", "FAILED", "PARTIAL")),
        ("records_processed_negative", F.col("records_processed") < 0),
    ]


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with the count ``n``; NULL keys are not grouped."""
    keys = list(keys)
    nonnull = df
    for k in keys:
        nonnull = nonnull.where(F.col(k).isNotNull())
    return nonnull.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_foreign_key(child: DataFrame, parent: DataFrame, child_col: str, parent_col: str = "id") -> DataFrame:
    """Child rows whose key names no parent row (a left anti join).

    Whether the parent keys are broadcast is left to their measured size.
    """
    p = parent.select(F.col(parent_col).alias("_parent_key")).where(F.col("_parent_key").isNotNull()).distinct()
    return child.join(p, child[child_col] == p["_parent_key"], "left_anti")


# -- rules declared with a schema -----------------------------------------------

def declared_rules(schema: T.StructType, given: T.StructType | None = None) -> list[tuple[str, str]]:
    """(column, rule) of every rule that ``schema`` declares.

    A decimal column declares its ``range`` as well. As a column of that very type cannot break it,
    it is listed only for columns that ``given``, the schema of the rows at hand, has in another type.
    """
    names = {"unique": "unique", "domain": "domain", "max_length": "length", "references": "foreign_key"}
    rules = []
    for f in schema.fields:
        rules += [(f.name, "not_null")] if not f.nullable else []
        rules += [(f.name, rule) for key, rule in names.items() if key in f.metadata]
        if isinstance(f.dataType, T.DecimalType) and given is not None and given[f.name].dataType != f.dataType:
            rules.append((f.name, "range"))
    return rules


def violations(rows: DataFrame, schema: T.StructType, tables: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """``column_name``, ``rule`` and ``key`` of every row of ``rows`` that breaks a declared rule.

    Of a repeated value every row is listed. A NULL breaks ``not_null`` only. Text compares exactly and
    its length counts characters. ``tables`` holds the tables that foreign keys refer to.
    """
    rules = declared_rules(schema, rows.schema)
    broken, found = [], []
    for column, rule in rules:
        value, meta = F.col(column), schema[column].metadata
        named = [F.lit(column).alias("column_name"), F.lit(rule).alias("rule")]
        present = rows.where(value.isNotNull())
        if rule == "unique":
            repeated = present.groupBy(column).count().where("count > 1")
            found.append(rows.join(repeated, column, "left_semi").select(*named, key))
        elif rule == "foreign_key":
            found.append(check_foreign_key(present, tables[meta["references"]], column).select(*named, key))
        else:
            breaks = {"not_null": value.isNull(),
                      "domain": ~value.isin(meta.get("domain", [])),
                      "length": F.char_length(value) > meta.get("max_length", 0),
                      "range": value.isNotNull() & value.try_cast(schema[column].dataType).isNull()}[rule]
            broken.append(F.when(breaks, F.struct(*named)))
    if broken:
        found.append(rows.select(F.explode(F.array_compact(F.array(*broken))).alias("_b"), key).select("_b.*", key))
    out = rows.select(F.lit("").alias("column_name"), F.lit("").alias("rule"), key).limit(0)
    for part in found:
        out = out.unionByName(part)
    return out
