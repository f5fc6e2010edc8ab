"""Text statistics and robust outlier rules, as Spark expressions only.

Two fixed rules reject texts that are too short or mostly repetition.  The
others are compared with their like: for each language and source a minimum
covariance determinant estimate finds the centre and shape of the bulk of the
documents, and a text far from it by Mahalanobis distance is rejected.

The estimate rests on just over half of a group, so that junk can make up
nearly the other half.  From several starts, the half nearest to the last
centre and shape gives the next ones until the determinant no longer falls;
the smallest determinant wins.  These steps work on the counts and moments of
small cells of the feature space instead of on single documents.
"""

from __future__ import annotations

from functools import reduce
from operator import add, mul

from pyspark.sql import Column, DataFrame, Window, functions as F

from deskpulse.session import shared_dir

MIN_WORDS = 20
WINDOW = 8
FEATURES = ("f0", "f1", "f2", "f3")
#: Makes the covariance of the inner half of a four-dimensional normal the whole's.
CORE_FACTOR = 2.11
#: Documents of each group that serve as starts, besides the median.
STARTS = 7
#: Least standard deviation of each feature: differences below it never count as unusual.
FLOOR = (0.06, 0.1, 0.1, 0.1)
#: Cells to each least standard deviation.
CELLS = 4


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Words are runs of other characters than ASCII white space; NULL has none.
    A repeated word lies in a window of eight words that occurs twice or more
    in the text.  Windows are compared by 64-bit hashes.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(*keep, F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)).alias("_words"),
                        F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"), lines.alias("_lines"))
    hashed = split.select(
        *keep, "n_symbols", F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("_words", lambda word: F.xxhash64(word)).alias("_hashes"))
    window = F.transform(F.sequence(F.lit(0), F.size("_hashes") - WINDOW),
                         lambda at: F.xxhash64(*[F.get("_hashes", at + step) for step in range(WINDOW)]))
    done = ("n_symbols", "n_words", "word_chars", "n_dup_lines")
    windows = hashed.select(*keep, *done, F.when(F.size("_hashes") >= WINDOW, window).alias("_windows"))
    placed = F.array_sort(F.transform("_windows", lambda value, at: F.struct(value.alias("value"), at.alias("at"))))
    ordered = windows.select(*keep, *done, F.when(F.size("_windows") > F.size(F.array_distinct("_windows")), placed).alias("_sorted"))

    def like(value: Column, at: Column) -> Column:
        return value["value"].eqNullSafe(F.get("_sorted", at)["value"])

    again = F.array_sort(F.transform(F.filter("_sorted", lambda x, at: like(x, at - 1) | like(x, at + 1)), lambda x: x["at"]))
    found = ordered.select(*keep, *done, again.alias("_again"))
    covered = F.aggregate("_again", F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(-WINDOW).alias("last")),
                          lambda so_far, at: F.struct((so_far["n"] + F.least(F.lit(WINDOW), at - so_far["last"])).alias("n"), at.alias("last")),
                          lambda so_far: so_far["n"])
    return found.select(*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines", F.coalesce(covered, F.lit(0).cast("bigint")).alias("n_repeat_words"))


def _groups(passed: DataFrame, min_group: int) -> DataFrame:
    """``(_l, _s, _group, _judge)``: the groups that a language and source belongs to, and whether it is judged by this one.

    That is the narrowest with ``min_group`` documents: its own, its language or all.
    """
    own, language, everything = (F.struct(F.lit(level).alias("level"), lang.alias("lang"), source.alias("source")) for level, lang, source in (
        (0, F.col("_l"), F.col("_s")), (1, F.col("_l"), F.lit(None).cast("string")), (2, F.lit(None).cast("string"), F.lit(None).cast("string"))))
    sizes = passed.groupBy(F.col("lang").cast("string").alias("_l"), F.col("source").cast("string").alias("_s")).count()
    judge = F.when(F.col("count") >= min_group, own).when(F.sum("count").over(Window.partitionBy("_l")) >= min_group, language).otherwise(everything)
    judged = sizes.select("_l", "_s", judge.alias("_by")).checkpoint()
    member = judged.select("_l", "_s", "_by", F.explode(F.array(own, language, everything)).alias("_group"))
    return member.join(judged.select(F.col("_by").alias("_group")).distinct(), "_group", "left_semi").select(
        "_l", "_s", "_group", (F.col("_group") == F.col("_by")).alias("_judge"))


def _features(stats: DataFrame) -> DataFrame:
    """Adds the transformed statistics; those of short texts are drawn towards the usual, as chance moves them more."""
    words = F.greatest("n_words", F.lit(1))
    trust = words / (words + 100)
    length = F.log((F.col("word_chars") + 1) / words)
    usual = stats.select("_group", length.alias("length")).groupBy("_group").agg(F.percentile_approx("length", 0.5).alias("_usual"))
    return stats.join(usual, "_group").select(
        "*", ((length - F.col("_usual")) * trust).alias("f0"), (F.log1p(10 * F.col("n_symbols") / words) * trust).alias("f1"),
        (F.col("n_dup_lines") / (F.col("n_dup_lines") + 10)).alias("f2"), (F.col("n_repeat_words") / words).alias("f3")).drop("_usual")


def _distance(groups: DataFrame) -> tuple[DataFrame, Column]:
    """The groups with the Cholesky factor of their covariance, and the squared distance of a row joined with them."""
    n = len(FEATURES)
    for i in range(n):
        for j in range(i + 1):
            rest = reduce(add, (F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}") for k in range(j)), F.lit(0.0))
            value = F.col(f"_c{j}{i}") - rest
            groups = groups.withColumn(f"_l{i}{j}", F.sqrt(F.greatest(value, F.lit(FLOOR[i] ** 2))) if i == j else value / F.col(f"_l{j}{j}"))
    solved: list[Column] = []
    for i, name in enumerate(FEATURES):
        rest = reduce(add, (F.col(f"_l{i}{k}") * solved[k] for k in range(i)), F.lit(0.0))
        solved.append((F.col(name) - F.col(f"_m{i}") - rest) / F.col(f"_l{i}{i}"))
    return groups.drop(*[f"_c{i}{j}" for i in range(n) for j in range(i, n)]), reduce(add, (x * x for x in solved))


def _bulk(rows: DataFrame) -> DataFrame:
    """The centre and shape of the bulk of each ``_group`` of ``rows(_group, doc_id, f0, f1, f2, f3)``."""
    n = len(FEATURES)
    pairs = [(i, j) for i in range(n) for j in range(i, n)]
    cell = [F.floor(F.col(name) * CELLS / FLOOR[i]).alias(f"_at{i}") for i, name in enumerate(FEATURES)]
    cells = rows.groupBy("_group", *cell).agg(
        F.count("*").alias("_n"), *[F.avg(name).alias(name) for name in FEATURES],
        *[F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"_q{i}{j}") for i, j in pairs]).drop(*[f"_at{i}" for i in range(n)]).checkpoint()

    median = F.struct(F.lit(0).cast("bigint").alias("order"), *[F.percentile_approx(name, 0.5).alias(name) for name in FEATURES])
    some = [F.min(F.struct(F.xxhash64("doc_id", F.lit(number)).alias("order"), *FEATURES)) for number in range(STARTS)]
    starts = rows.groupBy("_group").agg(F.count("*").alias("_all"), F.array(median, *some).alias("_starts"))
    groups = starts.select("_group", "_all", F.posexplode("_starts").alias("_start", "_from")).select(
        "_group", "_all", "_start", *[F.col("_from")[name].alias(f"_m{i}") for i, name in enumerate(FEATURES)],
        *[F.lit(FLOOR[i] ** 2 if i == j else 0.0).alias(f"_c{i}{j}") for i, j in pairs], F.lit(float("inf")).alias("_least"))

    def step(groups: DataFrame) -> DataFrame:
        """Rests each estimate on the half that is nearest by the last one; ``_least`` is the smallest determinant before."""
        factored, square = _distance(groups)
        near = Window.partitionBy("_group", "_start").orderBy("_square").rowsBetween(Window.unboundedPreceding, -1)
        away = cells.join(factored, "_group").withColumn("_square", square).withColumn("_nearer", F.coalesce(F.sum("_n").over(near), F.lit(0)))
        core = away.where(2 * F.col("_nearer") < F.col("_all") + n + 1).groupBy("_group", "_start").agg(
            F.first("_all").alias("_all"), F.first("_least").alias("_least"), F.sum("_n").alias("_n"),
            *[(F.sum(F.col(name) * F.col("_n")) / F.sum("_n")).alias(f"_m{i}") for i, name in enumerate(FEATURES)],
            *[F.sum(f"_q{i}{j}").alias(f"_q{i}{j}") for i, j in pairs])
        return core.select("_group", "_all", "_start", *[f"_m{i}" for i in range(n)], "_least", *[
            ((F.col(f"_q{i}{j}") / F.col("_n") - F.col(f"_m{i}") * F.col(f"_m{j}")) * CORE_FACTOR + (FLOOR[i] ** 2 if i == j else 0.0)).alias(f"_c{i}{j}")
            for i, j in pairs])

    unsettled = True
    while unsettled:
        groups = step(groups)
        determinant = reduce(mul, (F.col(f"_l{i}{i}") ** 2 for i in range(n)))
        sized = _distance(groups)[0].select("_group", "_start", determinant.alias("_determinant"))
        groups = groups.join(sized, ["_group", "_start"]).checkpoint()
        unsettled = not groups.where(F.col("_determinant") < 0.999 * F.col("_least")).isEmpty()
        groups = groups.withColumn("_least", F.least("_least", "_determinant"))
    columns = [c for c in groups.columns if c[:2] in ("_m", "_c")]
    best = groups.groupBy("_group").agg(F.min_by(F.struct(*columns), F.struct("_determinant", "_start")).alias("_best"))
    return best.select("_group", "_best.*")


def judge_quality(docs: DataFrame, max_distance: float = 6.0, min_group: int = 100) -> DataFrame:
    """``(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, distance, kept)`` for every row.

    Reads ``docs(doc_id, text, lang, source)``; NULL is a language or source
    like any other.  Documents of a source with fewer than ``min_group`` of
    their language that pass the fixed rules are compared with the whole
    language, and where even this has fewer, with all documents.  Repeated rows
    each get their verdict.
    """
    shared_dir(docs.sparkSession)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    stats = text_statistics(docs, "doc_id", "lang", "source").withColumn("base_failed", failed).checkpoint()
    passed = stats.where("NOT base_failed")
    groups = _groups(passed, min_group)
    own = passed["lang"].cast("string").eqNullSafe(groups["_l"]) & passed["source"].cast("string").eqNullSafe(groups["_s"])
    rows = _features(passed.join(groups, own).drop("_l", "_s", "lang", "source")).checkpoint()
    factored, square = _distance(_bulk(rows))
    names = [c for c in stats.columns if c not in ("lang", "source")]
    judged = rows.where("_judge").join(factored, "_group").select(*names, F.sqrt(square).alias("distance"))
    out = judged.unionByName(stats.where("base_failed").select(*names, F.lit(None).cast("double").alias("distance")))
    return out.withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= max_distance))
