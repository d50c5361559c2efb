"""Licence notices found by a trained paragraph classifier.

A paragraph is turned into the set of its words and word pairs.  A multinomial logistic regression, trained on notices and on ordinary
paragraphs of the corpus, predicts the licence family or ``unknown``.  How sure
it must be is calibrated on ordinary paragraphs that it has not seen.  Both use
all ordinary paragraphs of the corpus that share words with a notice, as it is
never asked about others.  Last,
the paragraph is compared with the notices of the predicted family and counts
only if it holds enough of one.

Notices are often wrapped, and stand in comments.  So each line is tried alone
and together with the lines that follow it up to the next blank one, as far as
the longest notice reaches.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedledger.llm.license_notices import LOOK_ALIKES, NOT_IN, NOTICES
from feedledger.session import run_dir

UNKNOWN = "unknown"
FEATURES = 1 << 14
#: What all ordinary paragraphs weigh together in training; an example of a notice weighs 1.
ORDINARY_WEIGHT = 100.0
#: The share of ordinary paragraphs that may look as sure as a notice.
FALSE_ALARMS = 0.001
#: The share of a notice's word pairs that a paragraph has to hold.
LEAST_OVERLAP = 0.6


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def pairs(tokens: Column) -> Column:
    """All pairs of neighbouring words, joined by a space."""
    second = F.slice(tokens, 2, F.greatest(F.size(tokens) - 1, F.lit(0)))
    first = F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0)))
    return F.zip_with(first, second, lambda a, b: F.concat(a, F.lit(" "), b))


def with_features(paragraphs: DataFrame) -> DataFrame:
    """Add ``__pairs`` and the words and pairs as sparse ``__features``."""
    tokens = paragraphs.withColumn("__words", words(F.col("paragraph"))).withColumn("__pairs", pairs(F.col("__words")))
    hashed = HashingTF(numFeatures=FEATURES, binary=True, inputCol="__grams", outputCol="__features")
    return hashed.transform(tokens.withColumn("__grams", F.concat("__words", "__pairs"))).drop("__grams", "__words")


def notice_pairs(notice: str) -> list[str]:
    tokens = "".join(c if c.isalnum() else " " for c in notice.lower()).split()
    return [f"{a} {b}" for a, b in zip(tokens, tokens[1:], strict=False)]


EVERY_NOTICE = [notice for notices in NOTICES.values() for notice in notices]
NOTICE_PAIRS = sorted({pair for notice in EVERY_NOTICE for pair in notice_pairs(notice)})
#: No notice counts as held by a text with fewer of these pairs.
FEWEST_PAIRS = min(ceil(LEAST_OVERLAP * len(set(notice_pairs(notice)))) for notice in EVERY_NOTICE)
#: Signs between words, comment marks among them; a line of nothing else is blank.
SIGNS = r"[^\p{L}\p{N}\n]*+"
#: At the start of each line: the line, and the words behind it that a notice begun there may reach.
STRETCH = (rf"(?md)^(?=([^\n]*+(?:{SIGNS}(?:\n(?!{SIGNS}(?:\n|\z)){SIGNS})?+[\p{{L}}\p{{N}}]++)"
           rf"{{0,{max(len(notice_pairs(notice)) for notice in EVERY_NOTICE)}}}))")


def notice_candidates(docs: DataFrame) -> DataFrame:
    """Lines, alone and with those that follow, where the words of a notice occur.

    Returns doc_id, ``row`` (a number for the input row), position (the first
    line's number from 0), paragraph, ``before`` (the line before it) and
    ``whole``, whether the paragraph reaches as far as a notice might.
    """
    lines = F.split("text", "\n")
    stretches = F.transform(F.regexp_extract_all("text", F.lit(STRETCH), F.lit(1)), lambda stretch, k: F.struct(
        k.alias("position"), stretch.alias("stretch")))
    starts = (docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
              .select("doc_id", "row", lines.alias("lines"), F.explode(stretches).alias("start"))
              .select("doc_id", "row", "start.*", F.get("lines", F.col("start.position") - 1).alias("before")))
    known = F.filter(pairs(words(F.col("stretch"))), lambda pair: pair.isin(NOTICE_PAIRS))
    parts = F.split("stretch", "\n")
    growing = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "\n"))
    return (starts.where(F.size(known) >= FEWEST_PAIRS)
            .select("doc_id", "row", "position", "before", "stretch", F.explode(growing).alias("paragraph"))
            .withColumn("whole", F.col("paragraph") == F.col("stretch")).drop("stretch"))


def overlap(found: Column, notices: list[str]) -> Column:
    """The largest share of one notice's word pairs that a paragraph holds."""
    shares = []
    for notice in notices:
        wanted = sorted(set(notice_pairs(notice)))
        shares.append(F.size(F.array_intersect(found, F.array(*map(F.lit, wanted)))) / F.lit(len(wanted)))
    return F.greatest(*shares) if len(shares) > 1 else shares[0]


@dataclass
class LicenseClassifier:
    families: list[str]
    model: LogisticRegressionModel
    #: A family's probability has to be above this, or the paragraph is unknown.
    least: float

    def predict(self, featured: DataFrame) -> DataFrame:
        """Add ``family`` and ``probability``."""
        known = F.slice(vector_to_array("__probability"), 2, len(self.families))
        # explode keeps a later filter from computing the prediction a second time
        scored = self.model.transform(featured).withColumn("__known", F.explode(F.array(known)))
        best = scored.withColumn("probability", F.array_max("__known"))
        family = F.element_at(F.array(*map(F.lit, self.families)), F.array_position("__known", F.col("probability")).cast("int"))
        return best.withColumn("family", F.when(F.col("probability") > self.least, family).otherwise(F.lit(UNKNOWN))).drop(
            "__known", "__probability", "__raw", "__features")


def notice_variants(notice: str) -> list[str]:
    """A notice as it stands, behind a copyright line, and its beginning and end alone."""
    tokens = notice.split()
    part = max(4, len(tokens) * 2 // 3)
    return [notice, f"Copyright 2020 The Authors. {notice}", " ".join(tokens[:part]), " ".join(tokens[-part:])]


def ordinary_paragraphs(candidates: DataFrame) -> DataFrame:
    """The paragraphs of all texts in which nothing comes near a notice, with features and their ``half``."""
    near = overlap(F.col("__pairs"), EVERY_NOTICE)
    whole = with_features(candidates.where("whole").select("row", "paragraph")).withColumn("near", near)
    text = Window.partitionBy("row")
    return (whole.withColumn("nearest", F.max("near").over(text)).where(F.col("nearest") < LEAST_OVERLAP / 2)
            .select("__features", F.pmod(F.xxhash64("paragraph"), F.lit(2)).alias("half")))


def train_classifier(candidates: DataFrame) -> LicenseClassifier:
    """Learn the families from their notices and ``unknown`` from the corpus.

    ``candidates`` are those of :func:`notice_candidates`.  All of them that
    are ordinary text are used: half for training, half to calibrate how sure a
    prediction must be.  Equal paragraphs are in the same half.
    """
    spark = candidates.sparkSession
    families = list(NOTICES)
    rows = [(v, float(k + 1), 1.0) for k, f in enumerate(families) for n in NOTICES[f] for v in notice_variants(n)]
    rows += [(text, 0.0, 1.0) for text in LOOK_ALIKES]
    notices = with_features(spark.createDataFrame(rows, "paragraph string, label double, weight double").coalesce(1))
    ordinary = ordinary_paragraphs(candidates).persist()
    weight = ORDINARY_WEIGHT / max(1, ordinary.where("half = 0").count())
    training = notices.select("__features", "label", "weight").unionByName(
        ordinary.where("half = 0").select("__features", F.lit(0.0).alias("label"), F.lit(weight).alias("weight"))).persist()
    regression = LogisticRegression(
        featuresCol="__features", labelCol="label", weightCol="weight", family="multinomial", regParam=0.001, maxIter=40,
        probabilityCol="__probability", rawPredictionCol="__raw")
    model = regression.fit(training).setPredictionCol("")
    surest = LicenseClassifier(families, model, 0.0).predict(ordinary.where("half = 1")).agg(
        F.percentile_approx("probability", 1 - FALSE_ALARMS)).first()[0]
    training.unpersist()
    ordinary.unpersist()
    return LicenseClassifier(families, model, max(0.3, min(surest or 0.0, 0.9)))


def family_overlap(found: Column) -> Column:
    """The largest share that ``found`` holds of a notice of the row's ``family``."""
    share = F.lit(0.0)
    for family, notices in NOTICES.items():
        share = F.when(F.col("family") == family, overlap(found, notices)).otherwise(share)
    return share


def names_another(paragraph: Column) -> Column:
    """Whether a paragraph holds a word that makes it another licence than the row's ``family``."""
    found = F.lit(False)
    for family, others in NOT_IN.items():
        found = F.when(F.col("family") == family, F.arrays_overlap(words(paragraph), F.array(*map(F.lit, others)))).otherwise(found)
    return found


def find_licenses(docs: DataFrame, classifier: LicenseClassifier | None = None) -> DataFrame:
    """Every paragraph that states a licence.

    Returns doc_id, position (the number, from 0, of the line where the notice
    begins), family, probability, overlap (the share of the nearest notice of
    the family that the paragraph holds) and the paragraph, which is the line
    and, for a wrapped notice, those that it goes on in.  A notice with a word
    that makes it another licence, such as "Affero", is not reported under the
    wrong family.  Texts that are NULL
    or empty have no paragraphs; repeated rows give repeated results.
    """
    path = f"{run_dir(docs.sparkSession, 'licenses')}/candidates"
    candidates = notice_candidates(docs)
    candidates.write.parquet(path)
    candidates = docs.sparkSession.read.schema(candidates.schema).parquet(path)
    classifier = classifier or train_classifier(candidates)
    found = classifier.predict(with_features(candidates)).where(F.col("family") != UNKNOWN)
    found = found.withColumn("overlap", family_overlap(F.col("__pairs"))).where(
        (F.col("overlap") >= LEAST_OVERLAP) & ~names_another(F.col("paragraph")))
    # a notice is told where it begins: not a line earlier, and not a line later
    later = F.regexp_replace("paragraph", r"^[^\n]*\n?", "")
    earlier = F.concat_ws("\n", "before", "paragraph")
    begins = ((family_overlap(pairs(words(later))) < F.col("overlap"))
              & (family_overlap(pairs(words(earlier))) <= F.col("overlap")))
    best = F.max(F.struct("overlap", (-F.length("paragraph")).alias("shortness"), "probability", "family", "paragraph")).alias("best")
    return (found.where(begins).groupBy("row", "position").agg(F.first("doc_id").alias("doc_id"), best)
            .select("doc_id", "position", "best.family", "best.probability", "best.overlap", "best.paragraph"))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in all documents of the corpus."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
