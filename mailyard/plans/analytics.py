"""Analytics over the archive: sketches, near duplicates, threads, clusters, models.

* ``approx_*`` use mergeable sketches (HyperLogLog++, percentile sketches)
  or partial aggregates, so cost is one pass with map-side combining.
* ``near_duplicate_bodies`` is MinHash LSH with exact verification.
* ``reply_threads`` and ``correspondent_components`` are connected
  components over star-shaped edge sets: a message (or a Message-ID) links
  to a hub node instead of to every other member, so no group ever emits
  all of its pairs.
* The two classifiers learn from sender hosts, subjects and folders; each
  has a held-out evaluation beside it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.functions.dates import month_start
from mailyard.functions.headers import angle_id, first_header, header_block
from mailyard.operators.components import connected_components
from mailyard.operators.keys import MESSAGE_KEY, belonging, clean_mailbox
from mailyard.operators.similarity import similar_pairs
from mailyard.operators.threads import threads
from mailyard.plans import inputs
from mailyard.session import ensure_checkpoint_dir
from mailyard.sources.raw import read_raw

QUANTILES = [0.25, 0.5, 0.75, 0.95, 0.99]


# -- sketches -----------------------------------------------------------------

def approx_distinct_senders_per_month(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct From addresses per sending month (HyperLogLog++).

    A relative standard deviation of 2% keeps a month outside 5% error at
    2.5 sigma (about 1% of months) and outside 15% practically never, with a
    quarter of the sketch memory and merge work of a 1% sketch.
    """
    msgs = inputs.messages(spark, root, "sent_ts").select(
        "mailbox", F.col("uid").alias("source_uid"), month_start(F.col("sent_ts")).alias("month")
    )
    senders = inputs.addresses(spark, root, "from", columns=("email_address",))
    rows = senders.join(msgs, ["mailbox", "source_uid"], "inner")
    return rows.groupBy("month").agg(
        F.approx_count_distinct("email_address", rsd).cast("long").alias("approx_senders")
    )


def approx_top_sender_hosts(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Sender hosts holding at least ``share`` of all From address rows.

    Counts per host are exact: a partial aggregate already bounds what each
    map task ships to one row per host it saw, so a sketch would not be
    cheaper.  The total is one scalar.
    """
    senders = inputs.mail_addresses(spark, root).filter(F.col("source_field") == "from")
    per_host = senders.groupBy("host_name").agg(F.count(F.lit(1)).alias("est_rows"))
    total = senders.count()
    return per_host.filter(F.col("est_rows") >= F.lit(share * total))


def approx_body_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate body-length quantiles per folder (rank error about 1/accuracy)."""
    msgs = inputs.messages(spark, root, "body_chars").select("mailbox", F.col("body_chars").alias("n"))
    sketched = msgs.groupBy("mailbox").agg(
        F.percentile_approx("n", F.array(*[F.lit(q) for q in QUANTILES]), accuracy).alias("qs")
    )
    ps = F.array(*[F.lit(q) for q in QUANTILES])
    return sketched.select(
        "mailbox", F.explode(F.arrays_zip(ps.alias("p"), F.col("qs").alias("v"))).alias("z")
    ).select("mailbox", F.col("z.p").cast("double").alias("p"), F.col("z.v").cast("long").alias("length_at_p"))


# -- near duplicates ----------------------------------------------------------

def near_duplicate_bodies(spark: SparkSession, root: str, threshold: float = 0.8) -> DataFrame:
    """Pairs of stored messages whose bodies' 5-shingle Jaccard index reaches ``threshold``."""
    msgs = inputs.messages(spark, root, "body").select(
        F.struct("mailbox", "uid").alias("doc"), F.col("body").alias("text")
    )
    pairs = similar_pairs(msgs, threshold)
    return pairs.select(
        F.col("doc_a.mailbox").alias("mailbox_a"),
        F.col("doc_a.uid").alias("uid_a"),
        F.col("doc_b.mailbox").alias("mailbox_b"),
        F.col("doc_b.uid").alias("uid_b"),
        F.col("similarity").cast("double").alias("similarity"),
    )


# -- threads and clusters -----------------------------------------------------

def reply_threads(spark: SparkSession, root: str) -> DataFrame:
    """Conversation threads: components of In-Reply-To -> Message-ID links."""
    raw = read_raw(spark, root).select(
        clean_mailbox(F.col("mailbox")).alias("mailbox"), "uid", header_block(F.col("content")).alias("h")
    )
    ensure_checkpoint_dir(spark)
    msgs = raw.select(
        "mailbox",
        "uid",
        angle_id(first_header(F.col("h"), "Message-ID")).alias("mid"),
        angle_id(first_header(F.col("h"), "In-Reply-To")).alias("irt"),
    ).repartition(*MESSAGE_KEY).distinct().checkpoint()
    found = threads(msgs)
    sizes = found.groupBy("thread_id").agg(F.count(F.lit(1)).alias("thread_size"))
    return found.join(sizes, "thread_id").select("mailbox", "uid", "thread_id", "thread_size")


def correspondent_components(spark: SparkSession, root: str, exclude: list[str] | None = None) -> DataFrame:
    """Clusters of addresses that appear together in messages (lower case).

    By default the owner's addresses - in 'to' rows of at least 10% of
    messages - are left out, since they would join everything.  Each
    message links its addresses to the message's smallest address (a star),
    not to each other.
    """
    rows = inputs.mail_addresses(spark, root).select(
        "mailbox", "source_uid", "source_field", F.lower("email_address").alias("addr")
    )
    if exclude is None:
        n_messages = rows.select("mailbox", "source_uid").distinct().count()
        to_share = (
            rows.filter(F.col("source_field") == "to")
            .groupBy("addr")
            .agg(F.count_distinct("mailbox", "source_uid").alias("n"))
            .filter(F.col("n") >= F.lit(0.1 * n_messages))
            .select("addr")
        )
        kept = rows.join(to_share, "addr", "left_anti")
    else:
        kept = rows.filter(~F.col("addr").isin(*[e.lower() for e in exclude]))
    per_message = kept.select("mailbox", "source_uid", "addr").distinct()
    hub = per_message.groupBy("mailbox", "source_uid").agg(F.min("addr").alias("hub"))
    edges = per_message.join(hub, ["mailbox", "source_uid"]).select(F.col("addr").alias("a"), F.col("hub").alias("b"))
    nodes = per_message.select(F.col("addr").alias("node"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("email_address"), "component", "size"
    )


# -- models -------------------------------------------------------------------

def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _bulk_training_data(spark: SparkSession, root: str, folder: str, seed: int) -> DataFrame:
    """One row per stored message: key, sender hosts and words, label (filed in ``folder``) and half."""
    msgs = inputs.messages(spark, root, "subject", "body")
    senders = (
        inputs.addresses(spark, root, "from", columns=("host_name",))
        .groupBy("mailbox", F.col("source_uid").alias("uid"))
        .agg(F.collect_set(F.concat(F.lit("@"), "host_name")).alias("hosts"))
    )
    hosts = F.coalesce("hosts", F.array().cast("array<string>"))
    data = msgs.join(senders, MESSAGE_KEY, "left").select(
        *MESSAGE_KEY,
        F.array_distinct(F.concat(hosts, _words(F.concat_ws(" ", "subject", "body")))).alias("tokens"),
        (F.col("mailbox") == folder).cast("double").alias("label"),
        F.pmod(F.xxhash64(*MESSAGE_KEY, F.lit(seed)), F.lit(2)).alias("half"),
    )
    # Training passes over the data many times; materialise it once (a
    # reliable checkpoint, so a lost executor does not redo the joins).
    ensure_checkpoint_dir(spark)
    return data.checkpoint()


def _score_unseen(data: DataFrame) -> DataFrame:
    """``data`` with the bulk model's columns; each half is scored by a model fitted to the other.

    The L1 penalty keeps the hosts and words that tell bulk mail apart and
    drops the many that say nothing.
    """
    model = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 16, binary=True),
            LogisticRegression(maxIter=50, regParam=0.003, elasticNetParam=1.0, standardization=False),
        ]
    )
    first, second = (data.filter(F.col("half") == half) for half in (0, 1))
    return model.fit(first).transform(second).unionByName(model.fit(second).transform(first))


def bulk_mail_classifier(
    spark: SparkSession, root: str, folder: str = "Bulk Mail", seed: int = 7
) -> DataFrame:
    """Learn bulk mail from folder placement; score the messages outside the bulk folder.

    Features: sender hosts and the words of subject and body.  ``seed`` deals the messages
    into two halves, and no message is scored by a model that was fitted to
    it.  Returns every message outside ``folder`` with its bulk probability
    and prediction; messages that score high are likely misfiled bulk mail.
    """
    scored = _score_unseen(_bulk_training_data(spark, root, folder, seed)).filter(F.col("label") == 0.0)
    return scored.select(
        *MESSAGE_KEY,
        vector_to_array("probability")[1].alias("bulk_score"),
        (F.col("prediction") == 1.0).alias("predicted_bulk"),
    )


def bulk_mail_holdout_metrics(
    spark: SparkSession, root: str, folder: str = "Bulk Mail", seed: int = 7
) -> dict[str, float]:
    """How well ``bulk_mail_classifier`` tells the folder of messages that its models have not seen.

    Returns accuracy, the accuracy of always giving the more common answer
    (``baseline``), and the area under the ROC curve.
    """
    predicted = _score_unseen(_bulk_training_data(spark, root, folder, seed))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(predicted)
    right = F.avg((F.col("prediction") == F.col("label")).cast("double"))
    accuracy, bulk = predicted.agg(right, F.avg("label")).first()
    return {"accuracy": float(accuracy), "baseline": float(max(bulk, 1 - bulk)), "auc": float(auc)}


def _host_profiles(spark: SparkSession, root: str) -> DataFrame:
    """``(host_name, token, share)``: the share of a host's mail with each subject word and in each folder.

    Words and folders are counted before the shuffle, so a host with a third
    of all mail is still summed where its rows are read.
    """
    msgs = inputs.messages(spark, root, "subject")
    senders = inputs.addresses(spark, root, "from", columns=("host_name",))
    folder = F.array(F.concat(F.lit("/"), "mailbox"), F.lit("/"))
    tokens = F.array_distinct(F.concat(folder, _words(F.col("subject"))))
    rows = belonging(senders, msgs, "subject").select("host_name", F.explode(tokens).alias("token"))
    counts = rows.groupBy("host_name", "token").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.filter(F.col("token") == "/").select("host_name", F.col("n").alias("total"))
    return counts.filter(F.col("token") != "/").join(totals, "host_name").select(
        "host_name", "token", (F.col("n") / F.col("total")).alias("share")
    )


def _nearest_category(profiles: DataFrame, labelled: DataFrame, hosts: DataFrame) -> DataFrame:
    """Each of ``hosts`` with the category of the labelled host, other than itself, whose mail is most like its own.

    Likeness is the cosine of the two profiles, after taking away what the
    labelled hosts have in common (the mean share of each token).
    """
    n_labelled = labelled.count()
    known = profiles.join(labelled, "host_name")
    usual = known.groupBy("token").agg((F.sum("share") / F.lit(max(n_labelled, 1))).alias("usual"))
    # Only what stands out from the usual share tells a host's kind.
    marked = profiles.join(usual, "token").withColumn("weight", F.greatest(F.col("share") - F.col("usual"), F.lit(0.0)))
    marked = marked.filter(F.col("weight") > 0).select("host_name", "token", "weight")
    norms = marked.groupBy("host_name").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    marked = marked.join(norms, "host_name").select("host_name", "token", (F.col("weight") / F.col("norm")).alias("weight"))
    theirs = marked.join(labelled, "host_name").select(
        F.col("host_name").alias("like"), "category", "token", F.col("weight").alias("their_weight")
    )
    alike = (
        marked.join(hosts.select("host_name"), "host_name")
        .join(theirs, "token")
        .filter(F.col("host_name") != F.col("like"))
        .groupBy("host_name", "like", "category")
        .agg(F.sum(F.col("weight") * F.col("their_weight")).alias("confidence"))
    )
    best = alike.groupBy("host_name").agg(F.max(F.struct("confidence", "category")).alias("best"))
    return best.select("host_name", F.col("best.category").alias("suggested_category"), "best.confidence")


def _labelled_hosts(hosts: DataFrame) -> DataFrame:
    """Hosts with a decided category, its spelling cleaned (``' Spam'`` is ``'spam'``)."""
    cleaned = hosts.select("host_name", F.lower(F.trim("category")).alias("category"))
    return cleaned.filter(~F.col("category").isin("", "??"))


def host_category_classifier(spark: SparkSession, root: str, min_confidence: float = 0.0) -> DataFrame:
    """Suggest a category for each uncategorised host from the mail it sent.

    A host gets the category of the hand-labelled host whose subjects and
    folders are most like its own; ``confidence`` is their likeness, from 0
    to 1.  Hosts below ``min_confidence`` get no suggestion.  The registry is
    labelled by hand, so it stays small beside the mail.
    """
    hosts = inputs.mail_hosts(spark, root)
    ensure_checkpoint_dir(spark)
    profiles = _host_profiles(spark, root).join(hosts.select("host_name"), "host_name").checkpoint()
    todo = hosts.filter(F.col("category").isNull() | F.trim("category").isin("", "??"))
    found = _nearest_category(profiles, _labelled_hosts(hosts), todo)
    return found.filter(F.col("confidence") >= min_confidence)


def host_category_holdout(spark: SparkSession, root: str, min_confidence: float = 0.0) -> DataFrame:
    """``(host_name, category, suggested_category, confidence)``: what each labelled host would get from the others."""
    hosts = inputs.mail_hosts(spark, root)
    ensure_checkpoint_dir(spark)
    profiles = _host_profiles(spark, root).join(hosts.select("host_name"), "host_name").checkpoint()
    labelled = _labelled_hosts(hosts)
    found = _nearest_category(profiles, labelled, labelled).filter(F.col("confidence") >= min_confidence)
    return labelled.join(found, "host_name")
