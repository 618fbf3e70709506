"""Classification jobs: the LIBSVM message classifier and document language."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import bayes as NB
from logloom.operators import bayes_table as NT
from logloom.operators import bayes_upkeep as NU
from logloom.operators import libsvm as SVM
from logloom.operators import split as S
from logloom.plans import duck
from logloom.session import run_folder
from logloom.sources.relational import read_mark, write_mark
from logloom.sources.tables import read_table

SEED = 1234
PREVIEW_ROWS = 20


def parsed_svm(spark: SparkSession, root: str) -> DataFrame:
    """LIBSVM lines with their parse outcome, label and features."""
    return SVM.parse_svm_lines(read_table(spark, root, "svm_lines"))


def svm_parse_report(spark: SparkSession, root: str) -> DataFrame:
    """LIBSVM lines per parse outcome."""
    return SVM.reason_counts(parsed_svm(spark, root))


def libsvm_scan(spark: SparkSession, root: str) -> DataFrame:
    """LIBSVM lines as label and 0-based sparse features, malformed lines flagged."""
    return SVM.libsvm_rows(parsed_svm(spark, root))


def train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Reproducible 70/30 split by a hash of each line id."""
    return S.hash_split(read_table(spark, root, "svm_lines").select("line_id"), "line_id", SEED)


TRAIN_TEST_SPLIT_SQL = """SELECT line_id, substr(md5('1234:' || CAST(line_id AS VARCHAR)), 1, 8) < 'b3333333'
  AS is_train FROM svm_lines"""


def random_split(spark: SparkSession, root: str) -> DataFrame:
    """Seeded random 70/30 split, as ``randomSplit`` draws it."""
    return S.random_split(read_table(spark, root, "svm_lines").select("line_id"), (0.7, 0.3), SEED)


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed lines with the hash-split flag."""
    ok = SVM.well_formed(parsed_svm(spark, root))
    return S.hash_split(ok, "line_id", SEED).select("line_id", "label", "indices", "values",
                                                   "is_train")


@dataclass
class Fitted:
    """A fitted classifier: its training lines, its parameters as a table and its predictions for the test lines."""

    n_train: int
    model: DataFrame
    predictions: DataFrame


def _fit(spark: SparkSession, root: str) -> Fitted:
    """Fit on the training lines, with the model in the scoring expression or, if it is too wide for that, in a table."""
    rows = _labelled(spark, root)
    test = rows.where(~F.col("is_train"))
    try:
        params, _ = NB.fit_params(rows, train="is_train")
    except NB.ModelTooWide:
        wide = NT.fit(rows, "is_train")
        return Fitted(sum(n for _, n, _ in wide.labels), NT.model_table(wide), NT.predict(test, wide, "line_id"))
    return Fitted(sum(p[1] for p in params), NB.model_table(spark, params), NB.predict(test, params))


def naive_bayes_fit(spark: SparkSession, root: str) -> DataFrame:
    """Log priors and log likelihoods per label, fitted on training lines."""
    return _fit(spark, root).model


def _predictions(spark: SparkSession, root: str) -> DataFrame:
    return _fit(spark, root).predictions


def naive_bayes_predict(spark: SparkSession, root: str) -> DataFrame:
    """Raw scores, probabilities and predicted label for every test line."""
    return _predictions(spark, root).select("line_id", "label", "raw", "probability", "prediction")


def preview_predictions(spark: SparkSession, root: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` test predictions by line id."""
    return (_predictions(spark, root).select("line_id", "label", "prediction")
            .orderBy("line_id").limit(n))


def naive_bayes_confusion(spark: SparkSession, root: str) -> DataFrame:
    """Test lines per (true label, predicted label)."""
    return NB.confusion(_predictions(spark, root))


def naive_bayes_class_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-label precision, recall and F1 on the held-out lines."""
    return NB.class_metrics(NB.confusion(_predictions(spark, root)))


def log_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    """Train on the hash split and report hold-out accuracy.

    Side outputs under a fresh folder in the shared folder: malformed lines
    with their reason, all test predictions, a preview of the first 20 by
    line id, and the model table.
    """
    parsed = parsed_svm(spark, root)
    out = run_folder(spark, "log-classifier")
    parsed.where(~F.col("reason").isin("ok", "empty", "comment")).select("line_id", "line", "reason") \
        .write.parquet(f"{out}/quarantine")
    fitted = _fit(spark, root)
    fitted.model.write.parquet(f"{out}/model")
    pred = fitted.predictions.select("line_id", "label", "raw", "probability", "prediction")
    pred.write.parquet(f"{out}/predictions")
    stored = spark.read.parquet(f"{out}/predictions")
    (stored.select("line_id", "label", "prediction").orderBy("line_id").limit(PREVIEW_ROWS)
     .write.parquet(f"{out}/preview"))
    return NB.accuracy_row(spark, fitted.n_train, stored)


BLOCK_ACCURACY_SCHEMA = "block bigint, n_lines bigint, n_correct bigint, accuracy double"


def classifier_upkeep_job(spark: SparkSession, root: str, block_lines: int = 1_000, job_folder: str | None = None) -> DataFrame:
    """How well each block of new lines is predicted by a classifier that learned all blocks before it.

    The learned sums stay in the job folder, so a later run with the same
    folder reads only the blocks after them.  The last block may still grow; it
    is predicted in every run and learned once a later block has arrived.  Lines
    come in order of their id: one that turns up in a block learned before is
    left out.
    """
    folder = run_folder(spark, "classifier-upkeep", job_folder)
    through = read_mark(spark, f"{folder}/learned")
    block = F.floor(F.col("line_id") / F.lit(block_lines)).cast("long").alias("block")
    lines = SVM.well_formed(parsed_svm(spark, root)).select(block, "line_id", "label", "indices", "values")
    learned = spark.createDataFrame([], NU.SUM_SCHEMA)
    if through is not None:
        lines = lines.where(F.col("block") > through)
        learned = spark.read.schema(NU.SUM_SCHEMA).parquet(f"{folder}/sums/through={through}")
    predictions, sums = NU.predict_then_learn(lines.checkpoint(), learned)
    at = f"{folder}/accuracy/after={-1 if through is None else through}"
    NU.block_accuracy(predictions).write.mode("overwrite").parquet(at)
    last = sums.agg(F.max("block")).first()[0]
    done = sums.where(F.col("block") < last).agg(F.max("block")).first()[0] if last is not None else None
    if done is not None:
        NU.add_sums(learned, sums.where(F.col("block") <= done)).write.mode("overwrite").parquet(f"{folder}/sums/through={done}")
        write_mark(spark, f"{folder}/learned", done)
    # A block that was the last one of a run has a newer row from the next run.
    rows = spark.read.schema(f"{BLOCK_ACCURACY_SCHEMA}, after bigint").parquet(f"{folder}/accuracy")
    newest = rows.groupBy("block").agg(F.max_by(F.struct("n_lines", "n_correct", "accuracy"), "after").alias("row"))
    return newest.select("block", "row.*")


LANGUAGES = ("de", "en", "es", "fr")
LETTERS = ("a", "e", "h", "o", "u", "w")


def letter_counts(docs: DataFrame) -> DataFrame:
    """Label (language index) and counts of six letters per document."""
    lang_index = F.array_position(F.array(*[F.lit(x) for x in LANGUAGES]), F.col("lang")) - 1
    text = F.col("text")
    counts = [(F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))).cast("double")
              for ch in LETTERS]
    return (docs.where(F.col("lang").isin(*LANGUAGES) & text.isNotNull())
            .select("doc_id", lang_index.cast("double").alias("label"),
                    F.array(*[F.lit(i + 1).cast("bigint")
                              for i in range(len(LETTERS))]).alias("indices"),
                    F.array(*counts).alias("values")))


def document_language_bayes(spark: SparkSession, root: str) -> DataFrame:
    """Language from six letter counts: hold-out accuracy of Naive Bayes."""
    rows = S.hash_split(letter_counts(read_table(spark, root, "documents")), "doc_id", SEED)
    params, _ = NB.fit_params(rows, len(LETTERS), train="is_train")
    n_train = sum(p[1] for p in params)
    pred = NB.predict(rows.where(~F.col("is_train")), params)
    return NB.accuracy_row(spark, n_train, pred)


SVM_PARSE_REPORT_SQL = f"""WITH {duck.SVM_PARSED}
SELECT reason, count(*) AS n FROM svm GROUP BY reason"""

_SVM_ROWS = f"""{duck.SVM_PARSED},
rows AS (SELECT line_id AS id, label, idx, vals,
                substr(md5('1234:' || CAST(line_id AS VARCHAR)), 1, 8) < 'b3333333' AS is_train
         FROM svm WHERE reason = 'ok'),
dd AS (SELECT max(list_max(idx)) AS d FROM rows),
{duck.bayes('rows', '(SELECT d FROM dd)')}"""

NAIVE_BAYES_FIT_SQL = f"""WITH {_SVM_ROWS}
SELECT CAST(label AS DOUBLE) AS label, n_c, pi, theta FROM model"""

NAIVE_BAYES_PREDICT_SQL = f"""WITH {_SVM_ROWS}
SELECT id AS line_id, label, raw, list_transform(e, lambda x: x / list_sum(e)) AS probability,
       prediction FROM pred"""

PREVIEW_PREDICTIONS_SQL = f"""WITH {_SVM_ROWS}
SELECT id AS line_id, label, prediction FROM pred ORDER BY id LIMIT 20"""

NAIVE_BAYES_CONFUSION_SQL = f"""WITH {_SVM_ROWS}
SELECT label, prediction, count(*) AS n FROM pred GROUP BY label, prediction"""

NAIVE_BAYES_CLASS_METRICS_SQL = f"""WITH {_SVM_ROWS},
labs AS (SELECT label AS c FROM pred UNION SELECT prediction FROM pred),
m AS (SELECT c, (SELECT count(*) FROM pred WHERE label = c) AS support,
             (SELECT count(*) FROM pred WHERE label = c AND prediction = c) AS tp,
             (SELECT count(*) FROM pred WHERE prediction = c) AS predicted FROM labs),
r AS (SELECT c, support, CASE WHEN predicted > 0 THEN tp / predicted END AS prec,
             CASE WHEN support > 0 THEN tp / support END AS recall FROM m)
SELECT c AS label, support, prec, recall,
       CASE WHEN prec + recall > 0 THEN 2 * prec * recall / (prec + recall) END AS f1 FROM r"""

LOG_CLASSIFIER_JOB_SQL = f"""WITH {_SVM_ROWS}
SELECT (SELECT count(*) FROM tr) AS n_train, count(*) AS n_test,
       count(*) FILTER (WHERE label = prediction) AS n_correct,
       count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy FROM pred"""

DOCUMENT_LANGUAGE_BAYES_SQL = f"""WITH
rows AS (SELECT doc_id AS id,
    CAST(CASE lang WHEN 'de' THEN 0 WHEN 'en' THEN 1 WHEN 'es' THEN 2 WHEN 'fr' THEN 3 END AS DOUBLE) AS label,
    [1, 2, 3, 4, 5, 6] AS idx,
    [CAST(length(text) - length(replace(text, 'a', '')) AS DOUBLE),
     CAST(length(text) - length(replace(text, 'e', '')) AS DOUBLE),
     CAST(length(text) - length(replace(text, 'h', '')) AS DOUBLE),
     CAST(length(text) - length(replace(text, 'o', '')) AS DOUBLE),
     CAST(length(text) - length(replace(text, 'u', '')) AS DOUBLE),
     CAST(length(text) - length(replace(text, 'w', '')) AS DOUBLE)] AS vals,
    substr(md5('1234:' || CAST(doc_id AS VARCHAR)), 1, 8) < 'b3333333' AS is_train
  FROM documents WHERE lang IN ('de', 'en', 'es', 'fr') AND text IS NOT NULL),
{duck.bayes('rows', '6')}
SELECT (SELECT count(*) FROM tr) AS n_train, count(*) AS n_test,
       count(*) FILTER (WHERE label = prediction) AS n_correct,
       count(*) FILTER (WHERE label = prediction) / count(*) AS accuracy FROM pred"""
