"""Labelled short messages: lengths, labels, tokens and corpus statistics.

``messages`` holds one row per delivery; a re-sent delivery repeats the
msg_id with identical content, so every job keeps one row per msg_id. That
de-duplication hash-partitions the table by msg_id, and the per-message
steps that follow (tokenising, per-message term counts) reuse that layout.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import IDF, CountVectorizer, SQLTransformer, StopWordsRemover, Tokenizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.dates import calendar_parts
from tablelab.functions.keys import is_train, split_bucket
from tablelab.functions.labels import char_count, known_label, normalized_label, spam_indicator
from tablelab.operators import text as tx
from tablelab.operators.cleaning import dedupe
from tablelab.operators.metrics import correct_counts
from tablelab.sources.tables import read_table, run_folder


def distinct_messages(spark: SparkSession, base_dir: str, where: Column | None = None) -> DataFrame:
    """One row per msg_id, optionally filtered first.

    Repeated deliveries are identical, so a row filter may run before the
    de-duplication; it then reaches the scan and shrinks the shuffle.
    """
    df = read_table(spark, base_dir, "messages")
    if where is not None:
        df = df.where(where)
    return dedupe(df, ["msg_id"])


def messages_with_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct messages whose text is present (the tokenisers need text)."""
    return distinct_messages(spark, base_dir, F.col("text").isNotNull())


def message_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """(msg_id, tokens) with white-space tokens of every message with text."""
    return tx.tokenize(messages_with_text(spark, base_dir).select("msg_id", "text"), "text").select(
        "msg_id", "tokens"
    )


def message_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """(msg_id, filtered): tokens without English stop words."""
    return tx.remove_stop_words(message_tokens(spark, base_dir), "tokens", "filtered").select("msg_id", "filtered")


def message_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message's length in code points (null text gives null)."""
    return distinct_messages(spark, base_dir).select("msg_id", char_count("text").alias("length"))


def length_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean text length for ham and for spam."""
    df = distinct_messages(spark, base_dir, known_label("label") & F.col("text").isNotNull())
    return df.groupBy(normalized_label("label").alias("label")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.avg(char_count("text")).alias("avg_length")
    )


def recode_message_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric class: spam 1.0, ham 0.0, anything else null."""
    return distinct_messages(spark, base_dir).select("msg_id", spam_indicator("label").alias("label_num"))


def tokenize_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased white-space tokens of each message."""
    return message_tokens(spark, base_dir)


def regex_tokenize_messages(spark: SparkSession, base_dir: str, pattern: str = tx.NON_WORD) -> DataFrame:
    """Lower-cased pieces between separator characters, empties dropped."""
    df = messages_with_text(spark, base_dir).select("msg_id", "text")
    return tx.regex_tokenize(df, "text", "tokens", pattern).select("msg_id", "tokens")


def message_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of white-space tokens per message."""
    return message_tokens(spark, base_dir).select("msg_id", F.size("tokens").alias("n_tokens"))


def remove_stop_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each message without English stop words."""
    return message_terms(spark, base_dir)


def message_bigrams(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """Runs of ``n`` consecutive tokens of each message."""
    return tx.ngrams(message_tokens(spark, base_dir), "tokens", "ngrams", n).select("msg_id", "ngrams")


def hashed_term_counts(spark: SparkSession, base_dir: str, buckets: int = tx.DEFAULT_BUCKETS) -> DataFrame:
    """Token counts per message and hash bucket."""
    return tx.hashed_term_counts(message_tokens(spark, base_dir), "msg_id", "tokens", buckets)


def hashed_tf_idf(spark: SparkSession, base_dir: str, buckets: int = tx.DEFAULT_BUCKETS) -> DataFrame:
    """IDF-weighted hashed token counts per message and bucket."""
    return tx.hashed_tf_idf(message_tokens(spark, base_dir), "msg_id", "tokens", buckets)


def token_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per token: occurrences and messages containing it."""
    per_doc = tx.term_counts(message_tokens(spark, base_dir), "msg_id", "tokens", term="token")
    freq = tx.corpus_frequencies(per_doc, term="token")
    return freq.select("token", F.col("total_count").alias("n_occurrences"), F.col("doc_count").alias("n_messages"))


def message_vocabulary(spark: SparkSession, base_dir: str, size: int = 10, min_docs: int = 2) -> DataFrame:
    """The ``size`` most frequent filtered terms found in ``min_docs`` messages."""
    per_doc = tx.term_counts(message_terms(spark, base_dir), "msg_id", "filtered")
    return tx.top_terms(tx.corpus_frequencies(per_doc), size, min_docs)


def message_tf_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    """TF-IDF of every filtered term in every message."""
    return tx.tf_idf(message_terms(spark, base_dir), "msg_id", "filtered")


def message_time_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar and clock parts of each message's send time."""
    df = distinct_messages(spark, base_dir)
    return df.select("msg_id", *[c.alias(n) for n, c in calendar_parts("received_at", "", "received_day").items()])


def sender_spam_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sender: labelled messages and the share that are spam.

    One sender sends about a tenth of all rows; the aggregation combines
    map-side, so that sender arrives at its reducer as one partial row per
    input partition.
    """
    df = distinct_messages(spark, base_dir, F.col("sender").isNotNull() & known_label("label"))
    agg = df.groupBy("sender").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(normalized_label("label") == F.lit("spam"), F.lit(1))).alias("n_spam"),
    )
    return agg.withColumn("spam_share", F.col("n_spam") / F.col("n_messages"))


def approx_distinct_senders(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct senders per day (HyperLogLog++, ~1% standard error).

    Repeated rows cannot change a distinct count, so the raw table is read
    without a de-duplication shuffle.
    """
    df = read_table(spark, base_dir, "messages").where(F.col("sender").isNotNull())
    return df.groupBy(F.to_date("received_at").alias("day")).agg(
        F.approx_count_distinct("sender", rsd).alias("n_senders")
    )


def labelled_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct messages with text and a ham/spam label: (msg_id, received_at, text, label)."""
    df = distinct_messages(spark, base_dir, F.col("text").isNotNull() & known_label("label"))
    return df.select("msg_id", "received_at", "text", spam_indicator("label").alias("label"))


#: More words than any vocabulary holds, so that none is left out.
ALL_WORDS = (1 << 31) - 1


def spam_features() -> Pipeline:
    """Text length plus TF-IDF of stop-word-filtered words, as ``features``.

    The vocabulary holds every word of the messages it is fitted on, each with a
    column of its own; words met later for the first time count towards the
    length only. It is kept on Spark's driver, as are the model's weights, one
    for each word.
    """
    return Pipeline(
        stages=[
            SQLTransformer(statement="SELECT *, CAST(char_length(text) AS DOUBLE) AS length FROM __THIS__"),
            Tokenizer(inputCol="text", outputCol="tokens"),
            StopWordsRemover(inputCol="tokens", outputCol="filtered"),
            CountVectorizer(inputCol="filtered", outputCol="tf", vocabSize=ALL_WORDS, minDF=1.0),
            IDF(inputCol="tf", outputCol="tf_idf"),
            VectorAssembler(inputCols=["tf_idf", "length"], outputCol="features"),
        ]
    )


def spam_pipeline(penalty: float = 0.0) -> Pipeline:
    """The spam features into a logistic model.

    Every stage is a JVM transformer or estimator, so the fitted pipeline
    scores batches and streams alike, and it can be saved and reloaded.
    """
    return Pipeline(stages=[spam_features(), LogisticRegression(regParam=penalty, maxIter=100, tol=1e-6)])


def train_spam_model(spark: SparkSession, base_dir: str, penalty: float = 0.0) -> PipelineModel:
    """Fit the spam pipeline on the training part of the labelled messages.

    The vocabulary and IDF weights are learned from training messages only.
    """
    train = labelled_messages(spark, base_dir).where(is_train("msg_id")).persist()
    try:
        # The vocabulary, IDF and model fits each pass over the training rows;
        # persisting them avoids repeating the scan and de-duplication.
        return spam_pipeline(penalty).fit(train)
    finally:
        train.unpersist()


def saved_spam_model(spark: SparkSession, base_dir: str, model_dir: str) -> PipelineModel:
    """The spam model saved in ``model_dir``; if nothing is there yet, one is trained on this input and saved.

    Scoring jobs that name a folder use the model trained earlier instead of
    fitting it on every run. A folder that holds something else is an error.
    """
    try:
        spark.read.text(f"{model_dir}/metadata")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        train_spam_model(spark, base_dir).write().save(model_dir)
    return PipelineModel.load(model_dir)


def held_out_predictions(spark: SparkSession, base_dir: str, model: PipelineModel, report_dir: str) -> DataFrame:
    """The model's predictions for the test messages; they and the right/wrong counts are written to ``report_dir``."""
    test = labelled_messages(spark, base_dir).where(~is_train("msg_id"))
    model.transform(test).select("msg_id", "label", "prediction").write.parquet(f"{report_dir}/test_predictions")
    scored = spark.read.parquet(f"{report_dir}/test_predictions")
    correct_counts(scored).write.parquet(f"{report_dir}/test_correct_counts")
    return scored


def spam_detection(spark: SparkSession, base_dir: str, report_dir: str | None = None) -> DataFrame:
    """Train the spam model, then report per-class accuracy on held-out messages.

    The split comes first, so no test word leaks into the vocabulary or the
    weights. Held-out predictions and right/wrong counts are written as a
    report; the per-class table is computed from the written predictions.
    """
    model = train_spam_model(spark, base_dir)
    scored = held_out_predictions(spark, base_dir, model, report_dir or run_folder(spark, "spam_detection"))
    hit = F.when(F.col("label") == F.col("prediction"), F.lit(1)).otherwise(F.lit(0))
    per = scored.groupBy(F.when(F.col("label") == 1.0, "spam").otherwise("ham").alias("label")).agg(
        F.count(F.lit(1)).alias("n_messages"), F.sum(hit).cast("long").alias("n_correct")
    )
    return per.withColumn("pct_correct", F.lit(100.0) * F.col("n_correct") / F.col("n_messages"))


def spam_penalty_selection(
    spark: SparkSession, base_dir: str, penalties: tuple[float, ...] = (0.001, 0.01, 0.1, 1.0), folds: int = 5,
    report_dir: str | None = None,
) -> DataFrame:
    """Mean log loss of the spam model for each penalty, cross-validated over the training messages.

    Each fold is left out once, and vocabulary, term weights and model are fitted
    on the others; the folds run side by side. The ``chosen`` penalty has the
    lowest loss (the larger one if two are equal). The model is then fitted with it
    on all training messages, and its predictions for the test messages are
    written as a report.
    """
    fold = (split_bucket("msg_id", 43) % folds).alias("fold")
    train = labelled_messages(spark, base_dir).where(is_train("msg_id")).select("text", "label", fold).persist()
    model = LogisticRegression(maxIter=200, tol=1e-8)
    grid = [{model.regParam: penalty} for penalty in penalties]
    log_loss = MulticlassClassificationEvaluator(metricName="logLoss")

    def losses(left_out: int) -> list[float]:
        others = train.where(F.col("fold") != left_out)
        features = spam_features().fit(others)
        examples = features.transform(others).select("features", "label").persist()
        try:
            scored = features.transform(train.where(F.col("fold") == left_out)).select("features", "label")
            return [log_loss.evaluate(fitted.transform(scored)) for fitted in model.fit(examples, grid)]
        finally:
            examples.unpersist()

    try:
        with ThreadPoolExecutor(max_workers=folds) as pool:
            by_fold = list(pool.map(losses, range(folds)))
    finally:
        train.unpersist()
    means = [sum(of_penalty) / folds for of_penalty in zip(*by_fold, strict=True)]
    chosen = min(zip(means, penalties, strict=True), key=lambda pair: (pair[0], -pair[1]))[1]
    out = report_dir or run_folder(spark, "spam_penalty_selection")
    held_out_predictions(spark, base_dir, train_spam_model(spark, base_dir, chosen), out)
    rows = [(penalty, mean, penalty == chosen) for penalty, mean in zip(penalties, means, strict=True)]
    return spark.createDataFrame(rows, "penalty double, mean_log_loss double, chosen boolean")


def spam_telling_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every term, how strongly its presence in a message points to spam (above 0) or to ham."""
    df = tx.remove_stop_words(tx.tokenize(labelled_messages(spark, base_dir), "text"), "tokens")
    n_spam, n_ham = df.agg(F.count_if(F.col("label") == 1.0), F.count_if(F.col("label") == 0.0)).first()
    terms = df.select("label", F.explode(F.array_distinct("filtered")).alias("term")).groupBy("term").agg(
        F.count_if(F.col("label") == 1.0).alias("n_spam"), F.count_if(F.col("label") == 0.0).alias("n_ham")
    )
    share = (F.col("n_spam") + 1) / F.lit(n_spam + 2.0) / ((F.col("n_ham") + 1) / F.lit(n_ham + 2.0))
    return terms.select("term", "n_spam", "n_ham", F.log(share).alias("log_odds"))


# Expected results as DuckDB SQL over the raw tables, registered as views by name.
# Spark ML's default English stop-word list (181 words), in its own order.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her "
    "hers herself it its itself they them their theirs themselves what which who whom this that these "
    "those am is are was were be been being have has had having do does did doing a an the and but if or "
    "because as until while of at by for with about against between into through during before after "
    "above below to from up down in out on off over under again further then once here there when where "
    "why how all any both each few more most other some such no nor not only own same so than too very s "
    "t can will just don should now i'll you'll he'll she'll we'll they'll i'd you'd he'd she'd we'd "
    "they'd i'm you're he's she's it's we're they're i've we've you've they've isn't aren't wasn't "
    "weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't shan't shouldn't mustn't can't "
    "couldn't cannot could here's how's let's ought that's there's what's when's where's who's why's would"
).split()
_DISTINCT = "(SELECT DISTINCT msg_id, received_at, sender, label, text FROM messages)"
_WS_CHARS = "chr(32) || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"
_WS_CLASS = r"'[ \t\n\r\x0b\f]'"
TOKENS_SQL = (
    f"(CASE WHEN text = '' THEN [''] WHEN rtrim(text, {_WS_CHARS}) = '' THEN CAST([] AS VARCHAR[]) "
    f"ELSE string_split_regex(rtrim(lower(text), {_WS_CHARS}), {_WS_CLASS}) END)"
)
_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
_NORM_LABEL = r"lower(regexp_replace(label, '^\s+|\s+$', '', 'g'))"

MESSAGE_LENGTHS_SQL = f"SELECT msg_id, CAST(length(text) AS INTEGER) AS length FROM {_DISTINCT} m"
LENGTH_BY_CLASS_SQL = f"""
SELECT {_NORM_LABEL} AS label, count(*) AS n_messages, avg(length(text)) AS avg_length
FROM {_DISTINCT} m WHERE text IS NOT NULL AND {_NORM_LABEL} IN ('ham', 'spam') GROUP BY 1
"""
RECODE_MESSAGE_CLASS_SQL = f"""
SELECT msg_id, CASE {_NORM_LABEL} WHEN 'spam' THEN 1.0 WHEN 'ham' THEN 0.0 END AS label_num FROM {_DISTINCT} m
"""
TOKENIZE_MESSAGES_SQL = f"SELECT msg_id, {TOKENS_SQL} AS tokens FROM {_DISTINCT} m WHERE text IS NOT NULL"
REGEX_TOKENIZE_MESSAGES_SQL = f"""
SELECT msg_id, list_filter(string_split_regex(lower(text), '[^A-Za-z0-9_]'), lambda t: t <> '') AS tokens
FROM {_DISTINCT} m WHERE text IS NOT NULL
"""
MESSAGE_TOKEN_COUNTS_SQL = (
    f"SELECT msg_id, CAST(len({TOKENS_SQL}) AS INTEGER) AS n_tokens FROM {_DISTINCT} m WHERE text IS NOT NULL"
)
_FILTERED = f"list_filter({TOKENS_SQL}, lambda t: NOT list_contains({_STOP_LIST}, lower(t)))"
REMOVE_STOP_WORDS_SQL = f"SELECT msg_id, {_FILTERED} AS filtered FROM {_DISTINCT} m WHERE text IS NOT NULL"
MESSAGE_BIGRAMS_SQL = f"""
SELECT msg_id, list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1]) AS ngrams
FROM (SELECT msg_id, {TOKENS_SQL} AS t FROM {_DISTINCT} m WHERE text IS NOT NULL) s
"""
TOKEN_FREQUENCIES_SQL = f"""
WITH per AS (SELECT msg_id, token, count(*) AS tf
             FROM (SELECT msg_id, unnest({TOKENS_SQL}) AS token FROM {_DISTINCT} m WHERE text IS NOT NULL) u
             GROUP BY msg_id, token)
SELECT token, CAST(sum(tf) AS BIGINT) AS n_occurrences, count(*) AS n_messages FROM per GROUP BY token
"""
_PER_TERM = f"""
per AS (SELECT msg_id, term, count(*) AS tf
        FROM (SELECT msg_id, unnest({_FILTERED}) AS term FROM {_DISTINCT} m WHERE text IS NOT NULL) u
        GROUP BY msg_id, term),
freq AS (SELECT term, CAST(sum(tf) AS BIGINT) AS total_count, count(*) AS doc_count FROM per GROUP BY term)
"""
MESSAGE_VOCABULARY_SQL = f"""
WITH {_PER_TERM}
SELECT term, CAST(row_number() OVER (ORDER BY total_count DESC, term) - 1 AS INTEGER) AS rank,
       total_count, doc_count
FROM freq WHERE doc_count >= 2 ORDER BY total_count DESC, term LIMIT 10
"""
MESSAGE_TF_IDF_SQL = f"""
WITH {_PER_TERM},
n AS (SELECT count(*) AS n FROM {_DISTINCT} m WHERE text IS NOT NULL)
SELECT per.msg_id, per.term, CAST(per.tf AS DOUBLE) AS tf, ln((n.n + 1.0) / (freq.doc_count + 1.0)) AS idf,
       per.tf * ln((n.n + 1.0) / (freq.doc_count + 1.0)) AS tf_idf
FROM per JOIN freq USING (term), n
"""
MESSAGE_TIME_PARTS_SQL = f"""
SELECT msg_id, CAST(year(received_at) AS INTEGER) AS year, CAST(month(received_at) AS INTEGER) AS month,
       CAST(day(received_at) AS INTEGER) AS day, CAST(hour(received_at) AS INTEGER) AS hour,
       CAST(dayofyear(received_at) AS INTEGER) AS day_of_year, CAST(weekofyear(received_at) AS INTEGER) AS week_of_year,
       strftime(received_at, '%Y-%m-%d') AS received_day
FROM {_DISTINCT} m
"""
SENDER_SPAM_SHARE_SQL = f"""
SELECT sender, count(*) AS n_messages, count(*) FILTER (WHERE {_NORM_LABEL} = 'spam') AS n_spam,
       count(*) FILTER (WHERE {_NORM_LABEL} = 'spam') / count(*) AS spam_share
FROM {_DISTINCT} m WHERE sender IS NOT NULL AND {_NORM_LABEL} IN ('ham', 'spam') GROUP BY sender
"""
SPAM_TELLING_TERMS_SQL = f"""
WITH m AS (SELECT msg_id, {_NORM_LABEL} = 'spam' AS spam, {_FILTERED} AS terms FROM {_DISTINCT} m
           WHERE text IS NOT NULL AND {_NORM_LABEL} IN ('ham', 'spam')),
n AS (SELECT count(*) FILTER (WHERE spam) AS s, count(*) FILTER (WHERE NOT spam) AS h FROM m),
t AS (SELECT term, count(*) FILTER (WHERE spam) AS n_spam, count(*) FILTER (WHERE NOT spam) AS n_ham
      FROM (SELECT spam, unnest(list_distinct(terms)) AS term FROM m) u GROUP BY term)
SELECT term, n_spam, n_ham, ln(((n_spam + 1) / (s + 2)) / ((n_ham + 1) / (h + 2))) AS log_odds FROM t, n
"""
