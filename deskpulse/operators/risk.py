"""Agent risk scoring.

Daily label: at risk when resolution rate and CSAT are both at or below their
channel's 20th percentile.  Features: the ten fact KPIs, NULLs filled with the
table-wide median and z-scored with the population deviation.  A random
forest (:mod:`deskpulse.operators.forest`) learns the label and scores every fact row; an
agent's risk is the mean daily probability and its flag a vote of the daily
flags.

Percentiles are exact (``percentile`` keeps one counter per distinct value;
KPIs have two decimals, so the counters are few and combine map-side).  The
global statistics are single-row aggregates read back as literals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from deskpulse.functions.dates import key_to_date
from deskpulse.operators.forest import Forest, fit_forest
from deskpulse.schemas import FACT_KPIS
from deskpulse.session import shared_dir


def channel_thresholds(facts: DataFrame, q: float = 0.2, by: str = "channel_id") -> DataFrame:
    """Per channel: interpolated ``q`` percentiles of resolution rate and CSAT."""
    return facts.groupBy(by).agg(
        F.percentile(F.col("resolution_rate").cast("double"), q).alias("resolution_p20"),
        F.percentile(F.col("csat_score").cast("double"), q).alias("csat_p20"))


def approx_channel_thresholds(facts: DataFrame, q: float = 0.2, accuracy: int = 1000,
                              by: str = "channel_id") -> DataFrame:
    """Like :func:`channel_thresholds` with a bounded sketch: the value's rank is
    within ``n / accuracy`` of ``q * n`` (accuracy 1000 gives 0.1 % of n)."""
    return facts.groupBy(by).agg(
        F.percentile_approx(F.col("resolution_rate").cast("double"), q, accuracy).alias("resolution_p20"),
        F.percentile_approx(F.col("csat_score").cast("double"), q, accuracy).alias("csat_p20"))


def risk_labels(facts: DataFrame, thresholds: DataFrame | None = None, by: str = "channel_id") -> DataFrame:
    """``risk_label`` 1 when both KPIs are at or below their channel's thresholds.

    The thresholds table has one row per channel (a fixed, tiny dimension),
    so it is broadcast.
    """
    t = thresholds if thresholds is not None else channel_thresholds(facts, by=by)
    at_risk = ((F.col("resolution_rate").cast("double") <= F.col("resolution_p20"))
               & (F.col("csat_score").cast("double") <= F.col("csat_p20")))
    return (facts.join(F.broadcast(t), by, "left")
            .withColumn("risk_label", F.when(at_risk, 1).otherwise(0)))


def global_medians(facts: DataFrame, columns: list[str] = FACT_KPIS) -> dict[str, float | None]:
    """Exact table-wide median of each column (interpolated for an even count)."""
    row = facts.agg(*[F.percentile(F.col(c).cast("double"), 0.5).alias(c) for c in columns]).first()
    return {c: row[c] for c in columns}


def impute_global_medians(facts: DataFrame, columns: list[str] = FACT_KPIS,
                          medians: dict[str, float | None] | None = None) -> DataFrame:
    """Each KPI as a double with NULLs replaced by its table-wide median."""
    med = medians if medians is not None else global_medians(facts, columns)
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(med[c]).cast("double")).alias(c)
              for c in columns]
    others = [c for c in facts.columns if c not in columns]
    return facts.select(*others, *filled)


def global_statistics(df: DataFrame, columns: list[str] = FACT_KPIS) -> dict[str, tuple[float | None, float | None]]:
    """Each column's mean and population deviation over the whole table."""
    row = df.agg(*[f(c).alias(f"{f.__name__}__{c}") for c in columns for f in (F.avg, F.stddev_pop)]).first()
    return {c: (row[f"avg__{c}"], row[f"stddev_pop__{c}"]) for c in columns}


def standardize_global(df: DataFrame, columns: list[str] = FACT_KPIS,
                       statistics: dict[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """Z-score each column over the whole table (population deviation; constant -> 0).

    ``statistics`` are means and deviations to use instead of the table's own.
    """
    out = []
    for c, (m, s) in (statistics or global_statistics(df, columns)).items():
        if m is None or not s:
            out.append(F.when(F.col(c).isNotNull(), F.lit(0.0)).alias(c))
        else:
            out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    others = [c for c in df.columns if c not in columns]
    return df.select(*others, *out)


def _labelled(facts: DataFrame, *columns: str) -> DataFrame:
    """Labelled facts, stored once and spread over all cores however few files they come from.

    They are dealt by their values, since Spark sorts all rows to deal them in turn.
    KPIs become doubles here, once, as all later steps compute with those.
    """
    shared_dir(facts.sparkSession)
    labelled = risk_labels(facts).select("agent_id", "date_id", *columns, "risk_label", *[F.col(c).cast("double").alias(c) for c in FACT_KPIS])
    return labelled.repartition(4 * facts.sparkSession.sparkContext.defaultParallelism, *labelled.columns).checkpoint()


def risk_features(facts: DataFrame) -> DataFrame:
    """Labelled, median-filled and standardised feature rows, one per fact.

    The labelled rows are stored once; medians, deviations, the fit and the
    scores all start from them.
    """
    return standardize_global(impute_global_medians(_labelled(facts)))


def _model_input(df: DataFrame, features: list[str]) -> DataFrame:
    """A feature with no value anywhere stays NULL after filling; for the
    forest it is a constant (0.0), so it is never split on."""
    others = [c for c in df.columns if c not in features]
    return df.select(*others, *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in features])


class RiskModel:
    """A fitted risk forest, or a constant when every label is the same."""

    def __init__(self, model, constant: float | None, features: list[str]):
        self.model = model
        self.constant = constant
        self.features = features

    def importances(self) -> list[float]:
        if self.model is None:
            return [0.0] * len(self.features)
        return self.model.importances(len(self.features)).tolist()

    def top_factor(self) -> str:
        """Feature with the highest importance; the first listed wins a tie."""
        imp = self.importances()
        best = max(range(len(imp)), key=lambda i: (imp[i], -i))
        return self.features[best]

    def score(self, features: DataFrame) -> DataFrame:
        """Adds ``probability`` (of label 1) and the daily ``flag``."""
        if self.model is None:
            scored = features.withColumn("probability", F.lit(float(self.constant)))
        else:
            scored = _model_input(features, self.features)
            scored = scored.withColumn("probability", self.model.probability(scored.sparkSession, self.features))
        return scored.withColumn("flag", F.col("probability") >= 0.5)


def fit_risk_forest(features: DataFrame, trees: int = 100, max_depth: int = 30,
                    max_bins: int = 128, seed: int = 42) -> RiskModel:
    """Train the forest on every labelled row.  A single-class label set gives a constant model."""
    counts = features.agg(F.count("*").alias("n"), F.sum("risk_label").alias("pos")).first()
    n, pos = counts["n"], counts["pos"] or 0
    if n == 0 or pos == 0 or pos == n:
        return RiskModel(None, 1.0 if n and pos == n else 0.0, FACT_KPIS)
    model = fit_forest(_model_input(features, FACT_KPIS), FACT_KPIS, "risk_label", ["agent_id", "date_id"], n,
                       trees=trees, max_depth=max_depth, max_bins=max_bins, seed=seed)
    return RiskModel(model, None, FACT_KPIS)


def flag_daily(daily: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Daily flag: probability at or above ``threshold``."""
    return daily.withColumn("flag", F.col("probability") >= threshold)


def agent_risk_rollup(daily: DataFrame, scored_date: dt.date | None = None,
                      top_factor: str | None = None) -> DataFrame:
    """Per agent: days, mean probability (4 places), flag when at least half the
    daily flags are set, plus the scoring date and top factor when given."""
    # The mean is taken over decimals (a double converts through its shortest
    # text form, so 0.37 stays 0.37) to round a true tie half up, not down.
    out = daily.groupBy("agent_id").agg(
        F.count("*").alias("days"),
        F.sum(F.col("probability").cast("decimal(38,18)")).alias("_sum"),
        F.count_if(F.col("flag")).alias("_flags"))
    mean = F.col("_sum") / F.col("days").cast("decimal(20,0)")
    cols = ["agent_id", F.col("days").cast("bigint").alias("days"),
            F.round(mean, 4).cast("decimal(5,4)").alias("risk_score"),
            (F.col("_flags") * 2 >= F.col("days")).alias("risk_flag")]
    if scored_date is not None:
        cols.insert(1, F.lit(scored_date).alias("scored_date"))
    if top_factor is not None:
        cols.append(F.lit(top_factor).alias("top_risk_factor"))
    return out.select(*cols)


def agent_risk(facts: DataFrame, scored_date: dt.date, trees: int = 100, seed: int = 42,
               max_depth: int = 30) -> tuple[DataFrame, RiskModel]:
    """Agent risk rows ``(agent_id, scored_date, risk_score, risk_flag,
    top_risk_factor)`` and the fitted model."""
    features = risk_features(facts)
    model = fit_risk_forest(features, trees=trees, seed=seed, max_depth=max_depth)
    daily = model.score(features)
    rows = agent_risk_rollup(daily, scored_date, model.top_factor()).select(
        "agent_id", "scored_date", "risk_score", "risk_flag", "top_risk_factor")
    return rows, model


def model_quality(facts: DataFrame, days: int = 7, trees: int = 100, max_depth: int = 30, seed: int = 42) -> DataFrame:
    """Per channel, how well the forest recognises at-risk days among the last ``days`` days.

    It learns from the days before alone: their medians, means and deviations
    also prepare the held-out rows.  Without earlier days there is no row.
    """
    labelled = _labelled(facts, "channel_id")
    day = key_to_date(F.col("date_id"))
    last = labelled.agg(F.max(day)).first()[0]
    start = F.date_sub(F.lit(last).cast("date"), days - 1)
    earlier, held_out = labelled.where(day < start), labelled.where(day >= start)
    if earlier.isEmpty():
        held_out = held_out.limit(0)
    medians = global_medians(earlier)
    filled = impute_global_medians(earlier, medians=medians)
    statistics = global_statistics(filled)
    model = fit_risk_forest(standardize_global(filled, statistics=statistics), trees=trees, max_depth=max_depth, seed=seed)
    scored = model.score(standardize_global(impute_global_medians(held_out, medians=medians), statistics=statistics))
    at_risk = F.col("risk_label") == 1
    return scored.groupBy("channel_id").agg(
        F.count("*").alias("facts"), F.count_if(at_risk).alias("labelled"), F.count_if("flag").alias("flagged"),
        F.count_if(at_risk & F.col("flag")).alias("hits"), F.avg((at_risk == F.col("flag")).cast("double")).alias("agreement"))


def store_risk_model(facts: DataFrame, path: str, trees: int = 100, max_depth: int = 30, seed: int = 42) -> None:
    """Trains the forest on all ``facts`` and stores it at ``path``, with the medians, means and deviations that prepare its input."""
    spark = facts.sparkSession
    labelled = _labelled(facts)
    medians = global_medians(labelled)
    filled = impute_global_medians(labelled, medians=medians)
    statistics = global_statistics(filled)
    fitted = fit_risk_forest(standardize_global(filled, statistics=statistics), trees=trees, max_depth=max_depth, seed=seed)
    if fitted.model is not None:
        fitted.model.save(spark, f"{path}/forest")
    constant = None if fitted.model is not None or labelled.isEmpty() else fitted.constant
    rows = [(c, medians[c], *statistics[c], fitted.model is not None, constant) for c in FACT_KPIS]
    spark.createDataFrame(rows, "kpi string, median double, mean double, deviation double, forest boolean, constant double").coalesce(1).write.parquet(f"{path}/preparation")


def score_with_stored_model(facts: DataFrame, path: str) -> DataFrame:
    """``(agent_id, date_id, probability, at_risk)`` of ``facts`` from the model at ``path`` alone.

    A model trained on a single label gives that label; one without training
    facts gives no rows.
    """
    rows = {r.kpi: r for r in facts.sparkSession.read.parquet(f"{path}/preparation").collect()}  # one row per KPI
    any_row = rows[FACT_KPIS[0]]
    model = RiskModel(Forest.load(facts.sparkSession, f"{path}/forest") if any_row.forest else None, any_row.constant or 0.0, FACT_KPIS)
    filled = impute_global_medians(facts.select("agent_id", "date_id", *FACT_KPIS), medians={c: rows[c].median for c in FACT_KPIS})
    scored = model.score(standardize_global(filled, statistics={c: (rows[c].mean, rows[c].deviation) for c in FACT_KPIS}))
    scored = scored.select("agent_id", "date_id", "probability", F.col("flag").alias("at_risk"))
    return scored if any_row.forest or any_row.constant is not None else scored.limit(0)


def feature_importance_table(spark, model: RiskModel) -> DataFrame:
    """One row per feature in model order: importance and whether it is the top one."""
    imp = model.importances()
    top = model.top_factor()
    return spark.createDataFrame([(f, float(v), f == top) for f, v in zip(model.features, imp)],
                                 "feature string, importance double, is_top boolean")
