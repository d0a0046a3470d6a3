"""Data-quality and distribution profiles of a table, each a single distributed pass.

Per-column results come from one wide aggregate that is then unpivoted into
one row per column, so the table is scanned once however many columns it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake import functions as CF
from cinelake.session import materialize
from cinelake.schemas import SENTINELS


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Distinct rows seen more than once, with their number of extra copies
    (nulls compare equal). Partial aggregation collapses copies per task."""
    cols = df.columns
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .select(*cols, (F.col("_n") - 1).alias("extra_copies")))


def _per_column(df: DataFrame, stats: dict[str, callable]) -> DataFrame:
    """One aggregate with stat_i(col) for every column, unpivoted to rows.

    ``stats`` maps an output name to a function Column -> aggregate Column.
    """
    cols = df.columns
    aggs = [fn(F.col(c)).alias(f"{name}__{i}") for i, c in enumerate(cols) for name, fn in stats.items()]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                 *[F.col(f"{name}__{i}").alias(name) for name in stats])
        for i, c in enumerate(cols)])
    return wide.select(F.inline(rows))


def column_info(df: DataFrame) -> DataFrame:
    """Position, name, Spark type name and filled-cell count of every column."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    counted = _per_column(df, {"non_null": F.count})
    type_col = F.create_map(*[x for c, t in types.items() for x in (F.lit(c), F.lit(t))])
    return counted.select(F.col("position").cast("int"), "column_name",
                          type_col[F.col("column_name")].alias("data_type"), "non_null")


def _missing(c, sentinels: Sequence[str]):
    return c.isNull() | c.isin(list(sentinels))


def missing_ratio(df: DataFrame, sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """Missing cells (null or a marker) per column, their percentage, and a flag
    for columns over half missing."""
    total = F.count(F.lit(1))
    counted = _per_column(df, {
        "missing": lambda c: F.count_if(_missing(c, sentinels)),
        "rows": lambda c: total,
    })
    pct = F.round(F.try_divide(F.lit(100.0) * F.col("missing"), F.col("rows")), 2)
    return counted.select("column_name", "missing", pct.alias("missing_pct"),
                          (pct > 50).alias("over_half"))


def long_values(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """(column_name, value) for every non-null cell of the given columns."""
    columns = list(columns or df.columns)
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                      for c in columns])
    return df.select(F.inline(cells)).where(F.col("value").isNotNull())


def value_counts(df: DataFrame) -> DataFrame:
    """Frequency of each non-null value per column: column, then count descending, then value."""
    counts = long_values(df).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy("column_name", F.desc("n"), "value")


def multi_value_tokens(df: DataFrame, genre: str = "genre", language: str = "language") -> DataFrame:
    """(column_name, token) for the multi-valued columns: genres after deleting the
    list-literal characters, split on `, `; languages split on `; `."""
    g = F.split(CF.strip_list_literal(genre), ", ")
    lang = F.split(F.col(language), "; ")
    pairs = F.array(F.struct(F.lit("genre").alias("column_name"), g.alias("tokens")),
                    F.struct(F.lit("language").alias("column_name"), lang.alias("tokens")))
    return (df.select(F.inline(pairs)).where(F.col("tokens").isNotNull())
            .select("column_name", F.explode("tokens").alias("token")))


def multi_value_counts(df: DataFrame) -> DataFrame:
    return multi_value_tokens(df).groupBy("column_name", "token").agg(F.count(F.lit(1)).alias("n"))


def categorical_profile(df: DataFrame) -> DataFrame:
    """Distinct-value count and full distribution (value -> count) of the genre,
    status and language columns. Counts are aggregated first, so each map holds
    one entry per distinct value, never one per row."""
    tokens = multi_value_tokens(df).select(
        F.when(F.col("column_name") == "genre", "Genre").otherwise("Language").alias("column_name"),
        F.col("token").alias("value"))
    status = df.where(F.col("status").isNotNull()).select(F.lit("Status").alias("column_name"),
                                                          F.col("status").alias("value"))
    counts = tokens.unionByName(status).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("num_diff_vals"),
        F.map_from_entries(F.collect_list(F.struct("value", "n"))).alias("distribution"))
    return every_column(df, ["Genre", "Status", "Language"]).join(found, "column_name", "left").select(
        "column_name", F.coalesce("num_diff_vals", F.lit(0).cast("long")).alias("num_diff_vals"),
        F.coalesce("distribution", F.create_map().cast("map<string,bigint>")).alias("distribution"))


def every_column(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """One row per column name, so that a column without values keeps its row."""
    return df.sparkSession.createDataFrame([(n,) for n in names], "column_name string")


def numeric_values(df: DataFrame) -> DataFrame:
    """(column_name, value) of the notebook's numeric columns, parsed (nulls kept,
    so a column without any number still forms a group)."""
    parsed = F.array(
        F.struct(F.lit("runtime_h").alias("column_name"), CF.parse_runtime("runtime").alias("value")),
        F.struct(F.lit("score").alias("column_name"), CF.parse_decimal("score").alias("value")),
        F.struct(F.lit("budget").alias("column_name"), CF.parse_money("budget").alias("value")),
        F.struct(F.lit("revenue").alias("column_name"), CF.parse_money("revenue").alias("value")),
    )
    return df.select(F.inline(parsed))


NUMERIC_PROFILE_COLUMNS = ["runtime_h", "score", "budget", "revenue"]


QUARTILES = (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))


def value_ranks(values: DataFrame) -> DataFrame:
    """Distinct (column_name, value) with the number of values before it and up to it."""
    counts = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_c"))
    partitions = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(counts.repartitionByRange(partitions, "column_name", "value")
                         .withColumn("_piece", F.spark_partition_id()))
    pieces = ranged.groupBy("column_name", "_piece").agg(F.sum("_c").alias("_sum"))
    earlier = Window.partitionBy("column_name").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = pieces.select("column_name", "_piece", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_off"))
    within = Window.partitionBy("column_name", "_piece").orderBy("value")
    upto = ranged.withColumn("_in", F.sum("_c").over(within)).join(offsets, ["column_name", "_piece"])
    return upto.select("column_name", "value", (F.col("_off") + F.col("_in") - F.col("_c")).alias("_before"),
                       (F.col("_off") + F.col("_in")).alias("_upto"))


def numeric_profile(df: DataFrame) -> DataFrame:
    """Mean, sample std, min, interpolated quartiles and max per numeric column.

    Quartiles are exact, interpolated linearly between order statistics (rank
    h = (n - 1) q, 0-based). Equal values are counted first, and running
    totals of the counts give the ranks, so neither a column nor a frequent value
    is ever gathered into one task.
    """
    values = numeric_values(df)
    stats = values.groupBy("column_name").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.count("value").alias("_n"))
    ranked = value_ranks(values.where(F.col("value").isNotNull()))
    ranked = ranked.join(stats.select("column_name", "_n"), "column_name")
    h = {q: (F.col("_n") - 1) * F.lit(p) for q, p in QUARTILES}
    lo = {q: F.floor(h[q]) + 1 for q, _ in QUARTILES}
    hi = {q: F.ceil(h[q]) + 1 for q, _ in QUARTILES}
    holds = lambda rank: (F.col("_before") < rank) & (rank <= F.col("_upto"))
    wanted = None
    for q, _ in QUARTILES:
        cond = holds(lo[q]) | holds(hi[q])
        wanted = cond if wanted is None else wanted | cond
    picked = ranked.where(wanted).groupBy("column_name", "_n").agg(*[
        agg for q, _ in QUARTILES for agg in (
            F.max(F.when(holds(lo[q]), F.col("value"))).alias(f"{q}_lo"),
            F.max(F.when(holds(hi[q]), F.col("value"))).alias(f"{q}_hi"))])
    quarts = picked.select("column_name", *[
        (F.col(f"{q}_lo") + (h[q] - F.floor(h[q])) * (F.col(f"{q}_hi") - F.col(f"{q}_lo"))).alias(q)
        for q, _ in QUARTILES])
    names = every_column(df, NUMERIC_PROFILE_COLUMNS)
    return names.join(stats, "column_name", "left").join(quarts, "column_name", "left").select(
        "column_name", "mean", "std", "min", "q25", "q50", "q75", "max")


def quality_profile(df: DataFrame) -> DataFrame:
    """Per column: type, filled and missing counts, missing share, a flag above
    half, exact distinct values; plus total and duplicate row counts.

    Equal cells of a column are counted together first, so a value is shuffled
    once however often it occurs."""
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cells = df.select(F.posexplode(F.array(*[F.col(c).cast("string") for c in df.columns])).alias("_at", "_value"))
    values = cells.groupBy("_at", "_value").agg(F.count(F.lit(1)).alias("_n"))
    counts = values.groupBy("_at").agg(
        F.sum(F.when(F.col("_value").isNotNull(), F.col("_n"))).alias("non_null"),
        F.sum(F.when(F.col("_value").isNull(), F.col("_n"))).alias("missing"), F.count("_value").alias("distinct_values"))
    names = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "_at int, column_name string")
    per_col = names.join(counts, "_at", "left").na.fill(0, ["non_null", "missing", "distinct_values"])
    # Every column's filled plus missing cells is the row count: no extra scan.
    total = F.col("non_null") + F.col("missing")
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("d")).select("d").scalar()
    dups = total - distinct_rows
    type_col = F.create_map(*[x for c, t in types.items() for x in (F.lit(c), F.lit(t))])
    pct = F.round(F.try_divide(F.lit(100.0) * F.col("missing"), total), 2)
    return per_col.select(
        "column_name", type_col[F.col("column_name")].alias("data_type"), "non_null", "missing",
        pct.alias("missing_pct"), (pct > 50).alias("over_half"), "distinct_values",
        total.alias("total_rows"), dups.alias("duplicate_rows"))


# Display labels of the processed notebook table, with units where values carry them.
DISPLAY_LABELS = {
    "film_name": "Name", "released_year": "Released year", "genre": "Genre",
    "director": "Director", "runtime": "Runtime (h)", "score": "Score", "status": "Status",
    "language": "Language", "budget": "Budget ($)", "revenue": "Revenue ($)",
}


def rename_columns(df: DataFrame, labels: dict[str, str] = DISPLAY_LABELS) -> DataFrame:
    """Rename columns to display labels (those absent from ``labels`` stay)."""
    return df.withColumnsRenamed({k: v for k, v in labels.items() if k in df.columns})


def preprocess_notebook(df: DataFrame, sentinels: Sequence[str] = SENTINELS) -> DataFrame:
    """The notebook's processed table: markers nulled, runtime in hours, score and
    money as numbers, columns under their display labels with units."""
    text = [c for c in df.columns if c not in ("runtime", "score", "budget", "revenue")]
    nulled = df.withColumns({c: F.when(F.col(c).isin(list(sentinels)), None).otherwise(F.col(c))
                             for c in df.columns})
    typed = nulled.select(
        *[F.col(c) for c in text if c in ("film_name", "released_year", "genre", "director")],
        CF.parse_runtime("runtime").alias("runtime"), CF.parse_decimal("score").alias("score"),
        *[F.col(c) for c in text if c in ("status", "language")],
        CF.parse_money("budget").alias("budget"), CF.parse_money("revenue").alias("revenue"))
    return rename_columns(typed)
