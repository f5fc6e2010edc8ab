"""Groups the spelling variants of a corpus's words by permuterm rotations.

Two words are near if they differ by one inserted, deleted or replaced letter.
Each word, marked with ``$`` at its end, is rotated so that one of its letters
comes last: *house* gives ``se$hou`` for its u.  All words that start alike up to
that last letter differ in it alone, and a word that equals the shared start
lacks it.  Sorting the rotations brings these words together.  Such a group holds
at most one word per letter of the alphabet, and every member needs only the
group's size and its two commonest words, so no pairs are written.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window, functions as F

from deskpulse.session import new_work_dir

ACCENTED = "À-ÿ"
LONG = 64


def text_words(docs: DataFrame) -> DataFrame:
    """``(doc_id, word)`` for every run of letters in ``docs(doc_id, text)``, A-Z in lower case.

    A repeated row gives its words again; NULL and empty texts have none.
    """
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    return docs.select("doc_id", F.explode(F.split(lower, f"[^a-z{ACCENTED}]+")).alias("word")).where("word != ''")


def count_words(words: DataFrame, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """``(word, n)`` for the words of at least that length and number."""
    return (words.where(F.char_length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def rotations(counts: DataFrame) -> DataFrame:
    """``(word, n, start, full, last_of_run)``: each rotation's start, shared by the words near at that place.

    ``full`` marks a rotation that is all start: the word that lacks the other
    words' last letter.  A letter can be left out of a run of equal ones at any
    place, with the same result; ``last_of_run`` marks the one that counts.
    Starts of very long words are replaced by their digests.
    """
    at = counts.select("word", "n", F.char_length("word").alias("_letters"), F.explode(F.sequence(F.lit(1), F.char_length("word") + 1)).alias("_at"))
    head, tail = F.expr("left(word, _at - 1)"), F.expr("substr(word, _at)")
    starts = at.select("word", "n", "_letters", F.explode(F.array(
        F.struct(F.concat(tail, F.lit("$"), head).alias("start"), F.lit(True).alias("full"), F.lit(False).alias("last_of_run")),
        F.struct(F.concat(F.expr("substr(word, _at + 1)"), F.lit("$"), head).alias("start"), F.lit(False).alias("full"),
                 (F.expr("substr(word, _at, 1) != substr(word, _at + 1, 1)")).alias("last_of_run")))).alias("_r"), "_at")
    start = F.when(F.char_length("_r.start") > LONG, F.sha2("_r.start", 256)).otherwise(F.col("_r.start"))
    return (starts.where("_r.full OR _at <= _letters")  # the end mark is never left out
            .select("word", "n", start.alias("start"), "_r.full", "_r.last_of_run"))


def near_words(counts: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` for words with near ones: how many, and the commonest as ``(-n, word)``; ties go to the lesser word."""
    group = Window.partitionBy("start")
    ranked = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    this = F.struct((-F.col("n")).alias("minus_n"), "word")
    members = rotations(counts).select(
        "word", "full", "last_of_run", F.count("*").over(group).alias("size"), F.count_if("full").over(group).alias("shorter"),
        F.count_if("last_of_run").over(group).alias("longer"), F.first(this).over(ranked).alias("first"), F.nth_value(this, 2).over(ranked).alias("second"))
    replaced = F.col("size") - F.col("shorter") - 1
    near = F.when(F.col("full"), F.col("longer")).otherwise(replaced + F.when(F.col("last_of_run"), F.col("shorter")).otherwise(0))
    best = F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    return members.where("size > 1").groupBy("word").agg(F.sum(near).alias("n_near"), F.min(best).alias("best"))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``(word, root)`` for ``(word, root)`` links: where following them ends.  Each round doubles the steps taken."""
    spark = forms.sparkSession
    for number in range(64):
        forms.write.parquet(f"{folder}/{number}")
        forms = spark.read.parquet(f"{folder}/{number}")
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = forms.join(onward, "root")
        if further.isEmpty():
            break
        forms = forms.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
    return forms


def spelling_forms(words: DataFrame, min_letters: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every word of ``words(word)`` that is long and common enough.

    ``form`` is the commonest near word if it is at least ``ratio`` times as
    common, else NULL; ``root`` is where following the forms ends.  NULL words
    are left out, and an empty table gives none.
    """
    spark = words.sparkSession
    folder = new_work_dir(spark, "spelling")
    count_words(words, min_letters, min_count).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    corrected = F.col("best.minus_n") <= -ratio * F.col("n")
    (counts.join(near_words(counts), "word", "left")
     .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(corrected, F.col("best.word")).alias("form"),
             F.when(corrected, -F.col("best.minus_n")).alias("form_n"))
     .write.parquet(f"{folder}/forms"))
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _roots(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), f"{folder}/roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
