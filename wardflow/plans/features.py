"""Per-stay measurement feature jobs: lab blocks, vital-sign concepts and their combination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow import presets
from wardflow.operators import concepts as cn
from wardflow.operators import features as fb
from wardflow.plans import events
from wardflow.sources.tables import Tables


# ------------------------------------------------------------------- labs

def lab_blocks(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Long lab statistics and last values, both from the stored summary."""
    summary = events.lab_summary(t)
    return fb.stats_long(summary), fb.latest_long(summary, value="last_val")


def lab_sparse_columns_frame(t: Tables) -> DataFrame:
    a, b = lab_blocks(t)
    sa = fb.block_null_shares(a).withColumn("block", F.lit("A"))
    sb = fb.block_null_shares(b).withColumn("block", F.lit("B"))
    return sa.unionByName(sb).select("feature", "block", "null_share", "kept")


def lab_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share of each pivoted lab feature column and whether it survives the 60% sparsity rule."""
    return lab_sparse_columns_frame(Tables(spark, data_dir))


def lab_features_frame(t: Tables, learn_from: DataFrame | None = None) -> DataFrame:
    """Lab features of every stay; ``learn_from`` names the stays that decide which ones are too sparse (all by default)."""
    a, b = lab_blocks(t)
    seen_a, seen_b = (a, b) if learn_from is None else (x.join(learn_from, "icustay_id", "left_semi") for x in (a, b))
    keep_a = fb.kept_features(fb.block_null_shares(seen_a))
    keep_b = fb.kept_features(fb.block_null_shares(seen_b))
    stays = a.select("icustay_id").distinct().join(b.select("icustay_id").distinct(), "icustay_id", "inner")
    return fb.dense_rows(stays, keep_a, a).unionByName(fb.dense_rows(stays, keep_b, b))


def lab_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-stay lab statistics and last values per item, pruned of sparse columns, in long form."""
    return lab_features_frame(Tables(spark, data_dir))


_LAB_A_SQL = f"""
SELECT icustay_id, CAST(itemid AS VARCHAR) || '_' || stat AS feature, value FROM (
  SELECT icustay_id, itemid, mean_val AS mean, max_val AS max, min_val AS min, stddev_val AS stddev,
    CAST(count_val AS DOUBLE) AS count FROM ({events.LAB_INTERVAL_STATS_SQL}) s
) UNPIVOT INCLUDE NULLS (value FOR stat IN (mean, max, min, stddev, count))
"""
_LAB_B_SQL = f"""
SELECT icustay_id, CAST(itemid AS VARCHAR) || '_lastmsrmt' AS feature, lastmsrmt AS value
FROM ({events.LAB_LATEST_IN_STAY_SQL}) l
"""


def _shares_sql(block_sql: str, block: str) -> str:
    return f"""
SELECT feature, '{block}' AS block,
  1 - count(DISTINCT icustay_id) FILTER (WHERE value IS NOT NULL) / (SELECT count(DISTINCT icustay_id) FROM ({block_sql}) q) AS null_share
FROM ({block_sql}) p GROUP BY feature
"""


LAB_SPARSE_COLUMNS_SQL = f"""
SELECT feature, block, null_share, null_share <= 0.6 AS kept FROM (
  {_shares_sql(_LAB_A_SQL, 'A')} UNION ALL {_shares_sql(_LAB_B_SQL, 'B')}
)
"""

LAB_FEATURES_SQL = f"""
WITH a AS ({_LAB_A_SQL}), b AS ({_LAB_B_SQL}), sh AS ({LAB_SPARSE_COLUMNS_SQL}),
s AS (SELECT DISTINCT icustay_id FROM a INTERSECT SELECT DISTINCT icustay_id FROM b),
ka AS (SELECT feature FROM sh WHERE block = 'A' AND kept),
kb AS (SELECT feature FROM sh WHERE block = 'B' AND kept)
SELECT s.icustay_id, ka.feature, a.value FROM s CROSS JOIN ka
  LEFT JOIN a ON a.icustay_id = s.icustay_id AND a.feature = ka.feature
UNION ALL
SELECT s.icustay_id, kb.feature, b.value FROM s CROSS JOIN kb
  LEFT JOIN b ON b.icustay_id = s.icustay_id AND b.feature = kb.feature
"""


# ------------------------------------------------------------ vital signs

# Chart items that feed the concept statistics and the concept last values.
CONCEPT_ITEM_IDS = sorted({i for items in presets.CONCEPT_ITEMS.values() for i in items})
LATEST_CONCEPT_ITEM_IDS = [
    i for i in presets.VITAL_SIGN_ITEMS if any(i in presets.CONCEPT_ITEMS[c] for c in presets.LATEST_CONCEPTS)]


def chart_concept_stats_frame(spark: SparkSession, summary: DataFrame) -> DataFrame:
    """Concept statistics from the bedside summary, for every stay with any bedside reading."""
    stats = events.chart_stats_of(summary).where(F.col("itemid").isin(CONCEPT_ITEM_IDS))
    return cn.merge_synonyms(stats, cn.concept_table(spark), keys=summary.select("icustay_id").distinct())


def chart_concept_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synonym items folded into 11 vital-sign concepts per stay, after unit conversion."""
    return chart_concept_stats_frame(spark, events.chart_summary(Tables(spark, data_dir)))


def chart_concept_latest_frame(spark: SparkSession, summary: DataFrame) -> DataFrame:
    """Concept last values from the latest readings of the last-value concepts' items only."""
    return cn.merge_latest_synonyms(events.chart_latest_of(summary, LATEST_CONCEPT_ITEM_IDS), cn.concept_table(spark))


def chart_concept_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last value per stay for heart rate, respiratory rate and temperature, averaged over synonym items."""
    return chart_concept_latest_frame(spark, events.chart_summary(Tables(spark, data_dir)))


def chart_concept_features_frame(spark: SparkSession, t: Tables) -> DataFrame:
    summary = events.chart_summary(t)
    return cn.concept_feature_rows(chart_concept_stats_frame(spark, summary), chart_concept_latest_frame(spark, summary),
                                   keys=summary.select("icustay_id").distinct())


def chart_concept_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 58 range-cleaned vital-sign features per stay, in long form."""
    return chart_concept_features_frame(spark, Tables(spark, data_dir))


def _concept_values_sql() -> str:
    rows = []
    for concept, items in presets.CONCEPT_ITEMS.items():
        for item in items:
            scale, offset = presets.ITEM_CONVERSIONS.get(item, (1.0, 0.0))
            rows.append(f"({item}, '{concept}', {scale}, {offset})")
    return "SELECT * FROM (VALUES " + ", ".join(rows) + ") v(itemid, concept, scale, off)"


CONCEPTS_SQL = _concept_values_sql()

CHART_CONCEPT_STATS_SQL = f"""
WITH c AS ({CONCEPTS_SQL}),
s AS ({events.CHART_MEASUREMENT_STATS_SQL}),
f AS (
  SELECT s.icustay_id, c.concept, avg(mean_val * scale + off) AS mean_val, avg(max_val * scale + off) AS max_val,
    avg(min_val * scale + off) AS min_val, avg(stddev_val * scale + off) AS stddev_val, max(count_val) AS count_val
  FROM s JOIN c ON s.itemid = c.itemid GROUP BY s.icustay_id, c.concept
),
k AS (SELECT DISTINCT s.icustay_id, c.concept FROM s CROSS JOIN (SELECT DISTINCT concept FROM c) c)
SELECT k.icustay_id, k.concept, f.mean_val, f.max_val, f.min_val, f.stddev_val, coalesce(f.count_val, 0) AS count_val
FROM k LEFT JOIN f ON f.icustay_id = k.icustay_id AND f.concept = k.concept
"""

CHART_CONCEPT_LATEST_SQL = f"""
WITH c AS ({CONCEPTS_SQL}), l AS ({events.CHART_LATEST_MEASUREMENT_SQL})
SELECT l.icustay_id, c.concept, avg(lastmsmt * scale + off) AS lastmsrmt
FROM l JOIN c ON l.itemid = c.itemid WHERE c.concept IN ('Heart_Rate', 'Respiratory_Rate', 'Temperature')
GROUP BY l.icustay_id, c.concept
"""


def _range_case(value: str, concept: str) -> str:
    parts = [f"WHEN {concept} = '{n}' THEN CASE WHEN {value} BETWEEN {lo} AND {hi} THEN {value} END"
             for n, (lo, hi) in presets.CONCEPT_RANGES.items()]
    return "CASE " + " ".join(parts) + f" ELSE {value} END"


CHART_CONCEPT_FEATURES_SQL = f"""
WITH s AS ({CHART_CONCEPT_STATS_SQL}), l AS ({CHART_CONCEPT_LATEST_SQL}),
u AS (
  SELECT icustay_id, concept, stat, value FROM (
    SELECT icustay_id, concept, mean_val AS mean, max_val AS max, min_val AS min, stddev_val AS stddev,
      CAST(count_val AS DOUBLE) AS count FROM s
  ) UNPIVOT INCLUDE NULLS (value FOR stat IN (mean, max, min, stddev, count))
  UNION ALL
  SELECT k.icustay_id, k.concept, 'lastmsrmt' AS stat, l.lastmsrmt AS value
  FROM (SELECT DISTINCT icustay_id, concept FROM s WHERE concept IN ('Heart_Rate', 'Respiratory_Rate', 'Temperature')) k
  LEFT JOIN l ON l.icustay_id = k.icustay_id AND l.concept = k.concept
)
SELECT icustay_id, concept || '_' || stat AS feature,
  CASE WHEN stat = 'count' THEN value ELSE {_range_case('value', 'concept')} END AS value
FROM u
"""


# ------------------------------------------------------------ combination

CHART_FEATURE_NAMES = [f"{c}_{s}" for c in presets.CONCEPT_ITEMS for s in presets.STATS] + [
    f"{c}_{presets.LATEST_SUFFIX}" for c in presets.LATEST_CONCEPTS]


def event_features_frame(spark: SparkSession, t: Tables, how: str = "left", learn_from: DataFrame | None = None) -> DataFrame:
    """Lab features with the vital-sign features attached.

    ``how='left'`` keeps stays with lab features only (a stay with vital signs
    but no labs loses them, as in the published features); ``how='full'`` also
    keeps stays that only have vital signs.  ``learn_from`` is that of ``lab_features_frame``.
    """
    labs = lab_features_frame(t, learn_from)
    charts = chart_concept_features_frame(spark, t)
    stays = labs.select("icustay_id").distinct()
    if how == "full":
        stays = stays.unionByName(charts.select("icustay_id").distinct()).distinct()
    chart_rows = fb.dense_rows(stays, CHART_FEATURE_NAMES, charts)
    return labs.unionByName(chart_rows)


def event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lab features with the vital-sign features attached, for stays that have lab features.

    A stay with labs but no bedside summary keeps null vital-sign features,
    as a left join of the wide blocks would.
    """
    return event_features_frame(spark, Tables(spark, data_dir))
