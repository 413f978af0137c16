"""Learned models over names and vulnerabilities (MLlib pipelines).

The two text classifiers are multinomial naive Bayes over hashed bags of words: tokenising and
hashing are row-wise, and training is a single distributed aggregation of token
counts per class, so a fit costs one pass over the data and the feature space has
a fixed size whatever the vocabulary. Each returns a held-out evaluation, so the
quality is measured on rows the model never saw.
"""

from __future__ import annotations

from math import log, sqrt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cpelens.operators.phrases import words
from cpelens.schemas import TRIPLE

#: Size of the hashed feature space.
FEATURES = 1 << 18

#: Additive smoothing of the token counts; small, as most hashed features are unseen
#: in any class and a large value would drown the evidence of small classes.
SMOOTHING = 0.01

#: One in so many groups of labelled rows is held out for evaluation.
HOLDOUT = 5

#: One in so many groups of training rows tells how far a text's evidence can be trusted.
TRUST = 4


def _pipeline(text: str) -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol=text, outputCol="_tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="_tokens", outputCol="_features", numFeatures=FEATURES),
            NaiveBayes(featuresCol="_features", labelCol="_label", modelType="multinomial", smoothing=SMOOTHING),
        ]
    )


class Classifier:
    """A fitted text classifier: ``predict(df)`` adds ``predicted`` and ``probability``.

    Rows that agree in the columns ``group`` are either all trained on or all held out.
    Naive Bayes trusts every word, also where words say nothing about the class. With
    ``weighed``, some training rows are kept back to weigh its evidence against the plain
    class shares: weights that chance alone could explain become zero.
    """

    def __init__(self, labelled: DataFrame, text: str, label: str, group: list[str], weighed: bool = False):
        self.text, self.label = text, label
        held_out = F.pmod(F.xxhash64(*group), F.lit(HOLDOUT)) == 0
        train, self.test = labelled.where(~held_out), labelled.where(held_out)
        self.indexer = StringIndexer(inputCol=label, outputCol="_label").fit(train)
        kept_back = F.pmod(F.xxhash64(F.lit(TRUST), *group), F.lit(TRUST)) == 0
        self.model = _pipeline(text).fit(self.indexer.transform(train.where(~kept_back) if weighed else train))
        self.weights = self._weigh(self.indexer.transform(train.where(kept_back))) if weighed else None
        self.decode = IndexToString(inputCol="prediction", outputCol="predicted", labels=self.indexer.labelsArray[0])

    def _evidence(self, df: DataFrame) -> DataFrame:
        """Each class's log score against the mean of all classes."""
        scored = self.model.transform(df).withColumn("_raw", vector_to_array("rawPrediction"))
        mean = F.aggregate("_raw", F.lit(0.0), lambda total, x: total + x) / F.size("_raw")
        centred = scored.withColumn("_mean", mean).withColumn("_evidence", array_to_vector(F.transform("_raw", lambda x: x - F.col("_mean"))))
        return centred.drop("_raw", "_mean", "rawPrediction", "probability", "prediction")

    def _weigh(self, rows: DataFrame):
        n = rows.count()
        if not n:
            return None
        # By chance, the steepest of k * k slopes reaches about this value.
        chance = 0.5 * sqrt(2 * log(max(2, len(self.indexer.labelsArray[0]) ** 2)) / n)
        weigh = LogisticRegression(featuresCol="_evidence", labelCol="_label", family="multinomial", elasticNetParam=1.0, regParam=chance, maxIter=50)
        return weigh.fit(self._evidence(rows))

    def predict(self, df: DataFrame) -> DataFrame:
        scored = self.weights.transform(self._evidence(df)) if self.weights else self.model.transform(df)
        return self.decode.transform(scored)

    def held_out(self) -> DataFrame:
        return evaluation(self.predict(self.test), self.label)


def evaluation(scored: DataFrame, label: str) -> DataFrame:
    """Per class of the held-out rows: rows, correct, precision, recall; plus an 'all' row."""
    s = scored.select(F.col(label).alias("cls"), "predicted")
    actual = s.groupBy("cls").agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("cls") == F.col("predicted"), 1)).alias("correct"))
    predicted = s.groupBy(F.col("predicted").alias("cls")).agg(F.count(F.lit(1)).alias("predicted_rows"))
    per = actual.join(predicted, "cls", "left_outer").select(
        "cls",
        "rows",
        "correct",
        (F.col("correct") / F.col("predicted_rows")).alias("precision"),
        (F.col("correct") / F.col("rows")).alias("recall"),
    )
    total = s.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("cls") == F.col("predicted"), 1)).alias("correct")).select(
        F.lit("all").alias("cls"), "rows", "correct", (F.col("correct") / F.col("rows")).alias("precision"), (F.col("correct") / F.col("rows")).alias("recall")
    )
    return per.unionByName(total)


def part_classifier(names: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Predict the platform class (a, o, h) of products from vendor, product and title.

    ``names`` holds part, vendor, product and title, and trains the model; whole products
    are held out. ``products`` holds part, vendor and product. Returns these with
    predicted_part and confidence, and the held-out evaluation.
    """
    text = F.concat_ws(" ", "vendor", "product", "title").alias("text")
    rows = names.where(F.col("part").isin("a", "o", "h")).select("part", "vendor", "product", text)
    clf = Classifier(rows, "text", "part", ["vendor", "product"])
    pred = clf.predict(products.select(*TRIPLE, F.concat_ws(" ", "vendor", "product").alias("text")))
    out = pred.select(*TRIPLE, F.col("predicted").alias("predicted_part"), F.array_max(vector_to_array("probability")).alias("confidence"))
    return out, clf.held_out()


def severity_classifier(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Predict the severity class of unscored vulnerabilities from description and platforms.

    ``items`` holds cve_id, cvss3_severity, description and platforms (the vendor
    and product tokens of the item's names). Items with a severity train and
    evaluate the model; it then predicts the rest. Returns (predictions for
    unscored items: cve_id, predicted_severity, confidence; held-out evaluation).
    """
    text = F.concat_ws(" ", F.coalesce("description", F.lit("")), F.coalesce("platforms", F.lit("")))
    rows = items.select("cve_id", "cvss3_severity", text.alias("text"))
    clf = Classifier(rows.where(F.col("cvss3_severity").isNotNull()), "text", "cvss3_severity", ["cve_id"], weighed=True)
    pred = clf.predict(rows.where(F.col("cvss3_severity").isNull()))
    out = pred.select("cve_id", F.col("predicted").alias("predicted_severity"), F.array_max(vector_to_array("probability")).alias("confidence"))
    return out, clf.held_out()


#: What identifies a pair of spellings, and what the matcher compares in it.
PAIR = [*TRIPLE, "dict_vendor", "dict_product"]
SIMILARITY = ["distance", "share", "suffix", "digits", "extended", "new_words", "lost_words", "length"]


def compared(pairs: DataFrame) -> DataFrame:
    """Adds the ``SIMILARITY`` of a feed product and a dictionary product to each pair, with its edit distance given."""
    ours, theirs = F.lower("product"), F.lower("dict_product")
    digits = lambda c: F.regexp_replace(c, r"\D", "")
    features = {
        "distance": F.col("distance"),
        "share": F.col("distance") / F.greatest(F.length("product"), F.lit(1)),
        "suffix": F.lower("vendor") != F.lower("dict_vendor"),
        "digits": digits(ours) != digits(theirs),
        "extended": (ours != theirs) & ours.startswith(theirs),
        "new_words": F.size(F.array_except(words(ours), words(theirs))),
        "lost_words": F.size(F.array_except(words(theirs), words(ours))),
        "length": F.log1p(F.length("product")),
    }
    return pairs.withColumns({f"_{name}": value.cast("double") for name, value in features.items()})


def told_apart(pairs: DataFrame, mentions: DataFrame, described: DataFrame) -> DataFrame:
    """Pairs that descriptions decide, with ``same`` as 1.0 or 0.0.

    A vulnerability whose configuration names the feed product and whose description names
    the dictionary's tells that both are the same. One whose description names the feed
    product as it is spelled, and not the dictionary's, tells that they differ.
    """
    named = mentions.select("cve_id", "vendor", "product").distinct().join(pairs.select(*PAIR), ["vendor", "product"])
    theirs = described.select("cve_id", F.col("vendor").alias("dict_vendor"), F.col("product").alias("dict_product"), F.lit(1.0).alias("_theirs"))
    ours = described.select("cve_id", "vendor", "product", F.lit(0.0).alias("_ours"))
    seen = named.join(theirs, ["cve_id", "dict_vendor", "dict_product"], "left").join(ours, ["cve_id", "vendor", "product"], "left")
    return seen.groupBy(*PAIR).agg(F.max(F.coalesce("_theirs", "_ours")).alias("same")).where("same IS NOT NULL")


class Matcher:
    """Tells from names alone whether a feed product is another spelling of a dictionary product.

    ``pairs`` are the candidates, ``same`` the verdicts on some of them. Whole feed products
    are held out for ``test``. Where all verdicts agree there is nothing to tell apart, and
    every pair gets their share of sameness.
    """

    def __init__(self, pairs: DataFrame, same: DataFrame):
        labelled = compared(pairs.join(same, PAIR))
        held_out = F.pmod(F.xxhash64("vendor", "product"), F.lit(HOLDOUT)) == 0
        train, self.test = labelled.where(~held_out), labelled.where(held_out)
        self.assembler = VectorAssembler(inputCols=[f"_{name}" for name in SIMILARITY], outputCol="_features")
        self.share = train.agg(F.avg("same"), F.count_distinct("same")).first()
        learns = self.share[1] == 2
        self.model = LogisticRegression(featuresCol="_features", labelCol="same", regParam=0.001, maxIter=50).fit(self.assembler.transform(train)) if learns else None

    def score(self, pairs: DataFrame) -> DataFrame:
        """The pairs with ``confidence``, the chance that both names denote one product."""
        if self.model is None:
            return pairs.withColumn("confidence", F.lit(1.0 if self.share[0] is None else float(self.share[0])))
        scored = self.model.transform(self.assembler.transform(compared(pairs)))
        return scored.select(*pairs.columns, vector_to_array("probability")[1].alias("confidence"))
