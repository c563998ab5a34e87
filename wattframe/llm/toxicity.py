"""Toxicity scores: boosted trees over dense text features, calibrated by isotonic regression.

Labelled documents are split three ways by a hash of their id. The first part yields a lexicon:
words and word beginnings with a weight of evidence for toxic texts. The second trains the
trees on features of whole texts: how dense lexicon entries are, how near they stand to
someone addressed, capitals, punctuation and disguised spellings. The third calibrates
the trees' scores to probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.storage import saved
from wattframe.sources.tables import table_path

# The most labelled rows that are learned from, and the most lexicon entries.
LABELLED_ROWS = 20_000
LEXICON_ENTRIES = 5_000

WORD = re.compile(r"[^\W_]+(?:[*@$!.'-][^\W_]+)*")
# Signs that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi", "*.-'")
PLAIN = re.compile(r"[^\W\d_]+")
# Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deiner ihr euch euer tu te toi ton ta tes vous votre vos tú ti usted ustedes vosotros tus".split()
)
NEAR = 5
FEATURES = (
    "weight_per_word", "hits_per_word", "stem_hits_per_word", "log_hits", "strongest", "near_second_person",
    "second_person_per_word", "capitals", "punctuation", "exclamation", "disguised_per_word", "disguised_hits", "log_words",
)


def _entries(word: str) -> tuple[str, ...]:
    """What a word is looked up as: itself, and its beginnings marked by a hyphen."""
    return (word, word[:5] + "-", word[:4] + "-") if len(word) > 5 else (word, word[:4] + "-") if len(word) == 5 else (word,)


def features(text: str, lexicon: dict[str, float]) -> list[float]:
    """The values of FEATURES for one text; all are 0 for an empty one."""
    words = WORD.findall(text)
    n = max(1, len(words))
    weight = strongest = 0.0
    hits, stems, disguised, disguised_hits, second, near = 0, 0, 0, 0, 0, 0
    known: dict[str, tuple[float, bool, bool, bool]] = {}
    last_second, waiting = -NEAR - 1, []
    for i, word in enumerate(words):
        entry = known.get(word)
        if entry is None:
            low = word.lower()
            plain = low if PLAIN.fullmatch(low) else low.translate(DISGUISES)
            looked = [lexicon.get(e, 0.0) for e in _entries(plain)]
            entry = known[word] = (max(looked), looked[0] > 0, plain != low and not low.isdigit(), low in SECOND_PERSON)
        w, whole, masked, you = entry
        disguised += masked
        if you:
            second += 1
            last_second = i
            near += sum(i - k <= NEAR for k in waiting)
            waiting = []
        if w > 0:
            weight += w
            strongest = max(strongest, w)
            hits += whole
            stems += not whole
            disguised_hits += masked
            if i - last_second <= NEAR:
                near += 1
            else:
                waiting.append(i)
    letters = max(1, len(text))
    capitals = sum(map(str.isupper, text))
    marks = Counter(re.findall(r"[^\w\s]", text))
    found = hits + stems
    return [
        weight / n, hits / n, stems / n, math.log1p(found), strongest, near / max(1, found), second / n, capitals / letters,
        sum(marks.values()) / letters, (marks["!"] + marks["?"]) / letters, disguised / n, math.log1p(disguised_hits), math.log1p(len(words)),
    ]


def _fold(parts: int) -> Column:
    """crc32 of the id as text, modulo ``parts``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def learn_lexicon(texts: DataFrame) -> dict[str, float]:
    """Weights of evidence for words and beginnings that are much more common in toxic texts.

    ``texts`` has ``text`` and ``toxic``. Counts are documents; an entry needs three toxic ones.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                entries, toxic = [], []
                for text, label in zip(*(c.to_pylist() for c in batch.slice(start, 500).columns)):
                    own = {e for w in {w.lower() for w in PLAIN.findall(text or "")} for e in _entries(w)}
                    entries += own
                    toxic += [label] * len(own)
                yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), pa.array(toxic, pa.int32())], ["entry", "toxic"])

    totals = texts.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    clean = totals.n - totals.toxic
    if not totals.toxic or not clean:
        return {}
    counts = texts.select("text", "toxic").mapInArrow(read, "entry string, toxic int").groupBy("entry").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    odds = F.log((F.col("bad") + 0.5) / (totals.toxic + 1)) - F.log((F.col("n") - F.col("bad") + 0.5) / (clean + 1))
    best = counts.where("bad >= 3").withColumn("weight", odds).where("weight > 2").orderBy(F.desc(F.col("weight") * F.sqrt("bad")), "entry")
    return {row.entry: row.weight for row in best.limit(LEXICON_ENTRIES).collect()}


def _features_of(docs: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    words = docs.sparkSession.sparkContext.broadcast(lexicon)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(text.as_py() or "", words.value) for text in batch.column(1)]
            columns = [pa.array([r[i] for r in rows], pa.float64()) for i in range(len(FEATURES))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", *FEATURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, " + ", ".join(f"{f} double" for f in FEATURES))


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column | None = None, labelled_docs: DataFrame | None = None) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (score of 0.5 or more) of every row of ``docs``.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null). Nothing is learned from rows where
    ``held_out`` holds, by default a fifth by hash of the id. Learning takes at most
    LABELLED_ROWS labelled rows, chosen by hash, with their texts from ``labelled_docs`` (by default
    ``docs``); every text is scored whole. Only texts are inputs of a score. Without labels of
    both kinds every score is the share of toxic ones, or 0. Null texts count as empty; repeated
    rows give repeated results.
    """
    out = (_fold(5) == 0) if held_out is None else held_out
    usable = labels.where(F.col("toxic").isin(0, 1)).where(~out).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = saved(usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS), "labelled")
    chosen = F.broadcast(chosen.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(4))))
    texts = saved((docs if labelled_docs is None else labelled_docs).select("doc_id", "text").join(chosen, "doc_id"), "labelled-texts")

    lexicon = learn_lexicon(texts.where("part < 2"))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    measured = saved(assembler.transform(_features_of(docs, lexicon)).select("doc_id", "features"), "features")
    train = assembler.transform(_features_of(texts, lexicon)).join(chosen, "doc_id").select("doc_id", "features", "toxic", "part")
    train = saved(train.dropDuplicates(["doc_id"]), "training").repartition(4).cache()
    result = measured.withColumn("held_out", out)
    kinds = {row.part: row.kinds for row in train.groupBy("part").agg(F.countDistinct("toxic").alias("kinds")).collect()}
    if kinds.get(2) == 2:
        trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=1).fit(train.where("part = 2"))

        def scored(df: DataFrame) -> DataFrame:
            return trees.transform(df).withColumn("raw", vector_to_array("probability")[1])

        if kinds.get(3) == 2:
            rows = scored(train.where("part = 3")).select("raw", F.col("toxic").cast("double").alias("toxic"))
            isotonic = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(rows)
            result = isotonic.transform(scored(result).drop("prediction"))
        else:
            result = scored(result).withColumn("score", F.col("raw"))
    else:
        share = train.agg(F.coalesce(F.avg("toxic"), F.lit(0.0)).alias("share")).first().share
        result = result.withColumn("score", F.lit(float(share)))
    train.unpersist()
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score"))
    return result.select("doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from ``labels``."""
    docs, labels = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "labels"))
    return toxicity_scores(docs, labels)
