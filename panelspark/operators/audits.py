"""Coverage, quality and screening audits.

Each audit is one or two aggregates over the data it checks, written so that
every source is scanned once: per-source id counts are reduced before any
join, and column profiles (non-null counts, minimum and maximum) for all
columns come out of a single aggregate.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelspark.study import ENTITY


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def unpivot_struct(df: DataFrame, keep: Sequence[str], columns: Mapping[str, Column], name: str, value: str) -> DataFrame:
    """Turn ``columns`` into rows ``(*keep, name, value)``."""
    entries = [F.struct(F.lit(n).alias(name), c.alias(value)) for n, c in columns.items()]
    return df.select(*keep, F.explode(F.array(*entries)).alias("_u")).select(*keep, f"_u.{name}", f"_u.{value}")


# ---------------------------------------------------------------- entity coverage


def id_counts(sources: Mapping[str, DataFrame], entity: str = ENTITY) -> DataFrame:
    """Rows per ``(source, entity)`` for every source that has the entity column.

    Each source is reduced on its own (partial aggregation), and only the small
    per-entity counts are unioned.
    """
    parts = [
        df.groupBy(F.col(entity).alias(entity)).agg(F.count(F.lit(1)).alias("_n")).select(
            F.lit(name).alias("source"), entity, "_n"
        )
        for name, df in sources.items()
        if df is not None and entity in df.columns
    ]
    if not parts:
        raise ValueError("no source has an entity column")
    return _union_all(parts)


def entity_coverage(
    main_ids: DataFrame,
    sources: Mapping[str, DataFrame],
    entity: str = ENTITY,
) -> DataFrame:
    """Per source: its entities, their overlap with ``main_ids`` and its rows.

    Columns: ``source, patients, overlap_with_main, main_patients, records,
    records_after`` where ``records_after`` counts rows whose entity is a main
    entity. Sources without the entity column are left out.
    """
    main = main_ids.select(entity).where(F.col(entity).isNotNull()).distinct().withColumn("_main", F.lit(True))
    main_n = main.agg(F.count(F.lit(1))).scalar()
    counts = id_counts(sources, entity).join(main, entity, "left")
    in_main = F.coalesce(F.col("_main"), F.lit(False))
    per_source = counts.groupBy("source").agg(
        F.count(entity).alias("patients"),
        F.count(F.when(in_main, F.col(entity))).alias("overlap_with_main"),
        F.sum("_n").alias("records"),
        F.coalesce(F.sum(F.when(in_main, F.col("_n"))), F.lit(0)).alias("records_after"),
    )
    listed = main_ids.sparkSession.createDataFrame([(name,) for name, df in sources.items() if entity in df.columns], "source string")
    # A source without rows has no counts but is still reported.
    return listed.join(per_source, "source", "left").na.fill(0).withColumn("main_patients", main_n)


def percent(num: Column, den: Column) -> Column:
    """``100 * num / den`` as double, 0 when ``den`` is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double") * F.lit(100.0), den.cast("double")), F.lit(0.0))


def consistency_report(
    spark: SparkSession,
    main_ids: DataFrame,
    sources: Mapping[str, DataFrame | None],
    entity: str = ENTITY,
) -> DataFrame:
    """Status, entities, overlap with the main entities, and rows per source.

    ``sources`` maps each listed name to its DataFrame, or ``None`` when the
    source is absent. Status is ``OK``, ``MISSING`` (absent: zero counts) or
    ``NO_ID_COLUMN`` (null counts except rows).
    """
    with_id = {n: df for n, df in sources.items() if df is not None and entity in df.columns}
    cov = entity_coverage(main_ids, with_id, entity) if with_id else None
    parts: list[DataFrame] = []
    if cov is not None:
        parts.append(
            cov.select(
                F.col("source").alias("file"),
                F.lit("OK").alias("status"),
                F.col("patients").cast("long"),
                F.col("overlap_with_main").cast("long"),
                percent(F.col("overlap_with_main"), F.col("main_patients")).alias("overlap_percent"),
                F.col("records").cast("long"),
            )
        )
    schema = "file string, status string, patients bigint, overlap_with_main bigint, overlap_percent double, records bigint"
    for name, df in sources.items():
        if df is None:
            parts.append(spark.createDataFrame([(name, "MISSING", 0, 0, 0.0, 0)], schema))
        elif entity not in df.columns:
            parts.append(
                df.agg(F.count(F.lit(1)).alias("records")).select(
                    F.lit(name).alias("file"),
                    F.lit("NO_ID_COLUMN").alias("status"),
                    F.lit(None).cast("long").alias("patients"),
                    F.lit(None).cast("long").alias("overlap_with_main"),
                    F.lit(None).cast("double").alias("overlap_percent"),
                    F.col("records").cast("long"),
                )
            )
    return _union_all(parts)


def restriction_audit(main_ids: DataFrame, sources: Mapping[str, DataFrame], entity: str = ENTITY) -> DataFrame:
    """What restricting each source to the main entities keeps and removes."""
    cov = entity_coverage(main_ids, sources, entity)
    return cov.select(
        "source",
        F.col("patients").cast("long"),
        F.col("overlap_with_main").cast("long"),
        percent(F.col("overlap_with_main"), F.col("main_patients")).alias("overlap_percent"),
        (F.col("main_patients") - F.col("overlap_with_main")).cast("long").alias("missing_patients"),
        (F.col("patients") - F.col("overlap_with_main")).cast("long").alias("extra_patients"),
        F.col("records").cast("long"),
        F.col("records_after").cast("long"),
        percent(F.col("records") - F.col("records_after"), F.col("records")).alias("removed_percent"),
    )


def restrict_to_entities(df: DataFrame, ids: DataFrame, entity: str = ENTITY) -> DataFrame:
    """Rows of ``df`` whose entity is in ``ids`` (a semi join; repeats kept).

    A source without the entity column passes through unchanged.
    """
    if entity not in df.columns:
        return df
    return df.join(ids.select(entity).distinct(), entity, "left_semi")


def common_entities(sources: Mapping[str, DataFrame], entity: str = ENTITY) -> DataFrame:
    """Entities present in every source that has the entity column."""
    n = sum(1 for df in sources.values() if df is not None and entity in df.columns)
    counts = id_counts(sources, entity).where(F.col(entity).isNotNull())
    per_id = counts.groupBy(entity).agg(F.count_distinct("source").cast("int").alias("sources"))
    return per_id.where(F.col("sources") == n)


def missing_entities(main_ids: DataFrame, sources: Mapping[str, DataFrame], entity: str = ENTITY) -> DataFrame:
    """``(source, entity)`` for each main entity that a source lacks."""
    main = main_ids.select(entity).where(F.col(entity).isNotNull()).distinct()
    parts = [
        main.join(df.select(entity).distinct(), entity, "left_anti").select(F.lit(name).alias("source"), entity)
        for name, df in sources.items()
        if df is not None and entity in df.columns
    ]
    return _union_all(parts)


def split_overlap(manifest: DataFrame, entity: str = "patient_id", side: str = "set") -> DataFrame:
    """Entities per split side and on both sides; evaluating it fails on overlap.

    The check is a Spark expression (``raise_error``), so the job that reads
    the result fails as soon as an entity sits on both sides.
    """
    per_id = manifest.groupBy(entity).agg(
        F.max(F.when(F.col(side) == "train", 1).otherwise(0)).alias("_tr"),
        F.max(F.when(F.col(side) == "test", 1).otherwise(0)).alias("_te"),
    )
    out = per_id.agg(
        F.sum("_tr").cast("long").alias("train_patients"),
        F.sum("_te").cast("long").alias("test_patients"),
        F.sum(F.col("_tr") * F.col("_te")).cast("long").alias("overlap"),
    )
    checked = F.when(
        F.col("overlap") > 0,
        F.raise_error(F.concat(F.lit("split overlap: "), F.col("overlap").cast("string"), F.lit(" entities"))),
    )
    return out.select(
        "train_patients",
        "test_patients",
        F.coalesce(checked.cast("long"), F.col("overlap")).alias("overlap"),
    )


# ---------------------------------------------------------------- column profiles


def sparsity_flags(df: DataFrame, columns: Sequence[str], drop_over: float = 0.8, keep_present: float = 0.1) -> DataFrame:
    """Missing share of each column and the three screening rules.

    ``drop_over_80``: missing share above ``drop_over``; ``keep_10_present``:
    present share at least ``keep_present``; ``any_present``: some value.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_p_{i}") for i, c in enumerate(columns)]
    prof = df.agg(*aggs)
    long = unpivot_struct(prof, ["_rows"], {c: F.col(f"_p_{i}") for i, c in enumerate(columns)}, "column_name", "_present")
    missing = F.try_divide((F.col("_rows") - F.col("_present")).cast("double"), F.col("_rows").cast("double"))
    present = F.try_divide(F.col("_present").cast("double"), F.col("_rows").cast("double"))
    return long.select(
        "column_name",
        missing.alias("missing_share"),
        (missing > drop_over).alias("drop_over_80"),
        (present >= keep_present).alias("keep_10_present"),
        (F.col("_present") > 0).alias("any_present"),
    )


def completeness(df: DataFrame, columns: Sequence[str], name: str = "predictor") -> DataFrame:
    """Non-null rows, total rows and percent present for each column."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(c)).alias(f"_p_{i}") for i, c in enumerate(columns)]
    prof = df.agg(*aggs)
    long = unpivot_struct(prof, ["_rows"], {c: F.col(f"_p_{i}") for i, c in enumerate(columns)}, name, "present")
    return long.select(
        name,
        F.col("present").cast("long"),
        F.col("_rows").cast("long").alias("total"),
        percent(F.col("present"), F.col("_rows")).alias("percent"),
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, non-null rows and whether it has at most one value.

    Values are unpivoted inside the scan and reduced by one grouped aggregate
    (partial aggregation, no row shuffled); "at most one distinct non-null
    value" is ``min = max`` (or no value), which needs no distinct count.
    """
    long = unpivot_struct(df, [], {c: F.col(c).cast("double") for c in columns}, "column_name", "_v")
    prof = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("_v").alias("present"),
        F.coalesce(F.min("_v") == F.max("_v"), F.lit(True)).alias("constant"),
    )
    return prof.select("column_name", F.col("rows").cast("long"), F.col("present").cast("long"), "constant")


def distinct_values_per_entity(df: DataFrame, columns: Sequence[str], entity: str = ENTITY) -> DataFrame:
    """Distinct non-null values of each column per entity, and whether constant."""
    long = unpivot_struct(df, [entity], {c: F.col(c).cast("double") for c in columns}, "column_name", "_v")
    out = long.groupBy("column_name", entity).agg(F.count_distinct("_v").alias("distinct_values"))
    return out.withColumn("constant", F.col("distinct_values") <= 1)


def feature_screen(
    df: DataFrame,
    targets: Sequence[str],
    candidates: Sequence[str],
    excluded_for: Mapping[str, Iterable[str]],
    sparse_over: float = 0.8,
) -> DataFrame:
    """Decide, per target, which candidate columns are features and why not.

    Reasons, first match wins: ``target`` (the column is the target),
    ``excluded`` (listed in ``excluded_for[target]``), ``constant`` (at most
    one distinct non-null value), ``sparse`` (more than ``sparse_over``
    missing); otherwise kept. One profile aggregate serves every target.
    """
    prof = column_profile(df, candidates)
    spark = df.sparkSession
    rules = spark.createDataFrame(
        [(t, c, c == t, c in set(excluded_for.get(t, ()))) for t in targets for c in candidates],
        "target string, column_name string, is_target boolean, is_excluded boolean",
    )
    j = rules.join(prof, "column_name")
    missing = F.try_divide((F.col("rows") - F.col("present")).cast("double"), F.col("rows").cast("double"))
    reason = (
        F.when(F.col("is_target"), "target")
        .when(F.col("is_excluded"), "excluded")
        .when(F.col("constant"), "constant")
        .when(F.coalesce(missing > sparse_over, F.lit(True)), "sparse")
    )
    return j.select(
        "target",
        F.col("column_name").alias("feature"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    )


def feature_categories(screen: DataFrame, categories: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Count kept features per target by name category.

    A feature counts in every category whose stem its lower-cased name
    contains; ``other`` counts kept features matching no category and
    ``total`` all kept features. Zero counts are omitted.
    """
    spark = screen.sparkSession
    rules = spark.createDataFrame([(c, s) for c, stems in categories for s in stems], "category string, stem string")
    kept = screen.where("kept").select("target", "feature")
    matched = kept.join(rules, F.lower(F.col("feature")).contains(F.col("stem")))
    per_cat = matched.groupBy("target", "category").agg(F.count_distinct("feature").alias("features"))
    other = (
        kept.join(matched.select("target", "feature").distinct(), ["target", "feature"], "left_anti")
        .groupBy("target")
        .agg(F.count(F.lit(1)).alias("features"))
        .withColumn("category", F.lit("other"))
    )
    total = kept.groupBy("target").agg(F.count(F.lit(1)).alias("features")).withColumn("category", F.lit("total"))
    cols = ["target", "category", F.col("features").cast("long").alias("features")]
    return per_cat.select(*cols).unionByName(other.select(*cols)).unionByName(total.select(*cols))


def label_audit(df: DataFrame, mappings: Mapping[str, Mapping[str, int]]) -> DataFrame:
    """Per encoded column: non-null labels, unmapped labels and their texts."""
    from panelspark.functions import is_unmapped

    cols = list(mappings)
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count(F.col(c)).alias(f"_nn{i}"), F.count_if(is_unmapped(c, mappings[c])).alias(f"_um{i}")]
    counts = df.agg(*aggs).select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"_nn{i}").alias("non_null"),
                        F.col(f"_um{i}").alias("unmapped"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("_e")
    ).select("_e.*")
    long = unpivot_struct(
        df.select(*cols),
        [],
        {c: F.when(is_unmapped(c, mappings[c]), F.col(c)) for c in cols},
        "column_name",
        "_label",
    ).where(F.col("_label").isNotNull())
    texts = long.select("column_name", "_label").distinct().groupBy("column_name").agg(
        F.array_sort(F.collect_list("_label")).alias("unmapped_values")
    )
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return counts.join(texts, "column_name", "left").select(
        "column_name",
        F.col("non_null").cast("long"),
        F.col("unmapped").cast("long"),
        F.coalesce(F.col("unmapped_values"), empty).alias("unmapped_values"),
    )


def split_summary(rows: DataFrame, label: str, entity: str = ENTITY, side: str = "set") -> DataFrame:
    """Entities and rows per split side, overall and where ``label`` is present."""
    per = rows.groupBy(side).agg(
        F.count_distinct(entity).alias("patients"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col(label)).alias("labelled_rows"),
        F.count_distinct(F.when(F.col(label).isNotNull(), F.col(entity))).alias("labelled_patients"),
    )
    all_patients = rows.agg(F.count_distinct(entity)).scalar()
    all_rows = rows.agg(F.count(F.lit(1))).scalar()
    return per.select(
        side,
        F.col("patients").cast("long"),
        F.col("rows").cast("long"),
        percent(F.col("patients"), all_patients).alias("patient_percent"),
        percent(F.col("rows"), all_rows).alias("row_percent"),
        F.col("labelled_rows").cast("long"),
        F.col("labelled_patients").cast("long"),
    )
