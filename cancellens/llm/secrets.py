"""Secret scan with corpus-wide ownership of every candidate value.

Three kinds of candidates are found in every whole text: ``assign`` (a password,
secret, token or API key followed by a value of six or more characters),
``access`` (access key ids of 20 or more characters) and ``hex`` (24 or more
lower-case hex digits).  Each value is hashed, and the hash is counted over the
distinct repositories and owners that hold it.  A value held by several owners is
a widely copied example; one held by a single owner looks like a live credential.
A live ``assign`` value is also found where it stands without its label, as a word of
its own with letters and digits (``bare``).

Only Spark expressions are used, and only hashes of values are stored.  NULL texts
count as empty and have no spans; a NULL owner or repository counts as one of its
own.  Repeated rows are scanned and returned as often as they occur.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cancellens.llm.storage import stored

#: kind -> (pattern, group of the value, least length of the value)
KINDS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: A word that could be the value of an ``assign`` elsewhere; full stops after it don't count.
BARE = (
    r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])(?=[0-9+/_.=-]*[A-Za-z])[A-Za-z0-9+/_.=-]{5,}[A-Za-z0-9+/_=-]", 0, 6,
)
_PATTERNS = KINDS | {"bare": BARE}
#: A cheap test that every text with a match passes.
HINTS = {"assign": r"(?i:passw|secret|token|api_?key)", "access": "AKIA", "hex": r"[0-9a-f]{24}", "bare": "[0-9]"}

#: A value that so many owners hold is an example that people copy.
EXAMPLE_OWNERS = 3


def _matches(kind: str) -> Column:
    """Matches of one kind in ``text``: lengths of the text before each and of the match, and its value."""
    pattern, group, _ = _PATTERNS[kind]
    text = F.when(F.col("text").rlike(HINTS[kind]), F.col("text")).otherwise(F.lit(""))
    between = F.transform(F.split(text, pattern, -1), F.length)
    length = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length)
    value = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
        lambda v: F.struct(F.length(v).alias("length"), F.substring(F.sha2(F.rtrim(v, F.lit(".")), 256), 1, 32).alias("digest")),
    )
    rows = F.arrays_zip(between.alias("before"), length.alias("length"), value.alias("value"))
    return F.filter(rows, lambda r: r["length"].isNotNull())


def scan(docs: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with its matches, numbered, without the text."""
    kinds = [F.struct(F.lit(kind).alias("kind"), _matches(kind).alias("found")) for kind in _PATTERNS]
    return docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
        F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
    ).select(F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner", F.array(*kinds).alias("kinds"))


def spans(scanned: DataFrame) -> DataFrame:
    """One row per candidate: row, repository, owner, kind, start, end and the value's digest.

    Offsets are in code points, ``end`` is exclusive.
    """
    upto = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    least = F.create_map(*(F.lit(x) for kind, (_, _, n) in _PATTERNS.items() for x in (kind, n)))
    return (
        scanned.select("row", "repository", "owner", F.explode("kinds").alias("k"))
        .select("row", "repository", "owner", "k.kind", F.posexplode("k.found").alias("place", "m"))
        .withColumn("end", F.sum(F.col("m.before") + F.col("m.length")).over(upto))
        .where(F.col("m.value.length") >= least[F.col("kind")])
        .select(
            "row", "repository", "owner", "kind", (F.col("end") - F.col("m.length")).alias("start"), "end",
            F.col("m.value.digest").alias("digest"),
        )
    )


def ownership(found: DataFrame) -> DataFrame:
    """(digest, repositories, owners, labeled): how many distinct ones hold each value, and whether any labels it."""
    labeled = F.max("labeled").alias("labeled")
    by_repository = (
        found.withColumn("labeled", F.col("kind") == "assign").groupBy("digest", "owner", "repository").agg(labeled)
    )
    by_owner = by_repository.groupBy("digest", "owner").agg(F.count("*").alias("repositories"), labeled)
    return by_owner.groupBy("digest").agg(
        F.sum("repositories").alias("repositories"), F.count("*").alias("owners"), labeled
    )


def find_secrets(docs: DataFrame, repository: Column, owner: Column, example: int = EXAMPLE_OWNERS) -> DataFrame:
    """(doc_id, secrets) of every row of ``docs`` (doc_id, text and the owner columns).

    ``secrets`` lists, in text order, structs of start, order (of the kind), kind,
    end, repositories, owners and live.  ``live`` is false for a value that at least
    ``example`` owners hold.  ``bare`` ones are always live and start outside all other
    spans.  Texts without secrets have an empty list.
    """
    scanned = stored(scan(docs, repository, owner), "secret-candidates")
    found = spans(scanned)
    live = F.col("owners") < example
    bare = F.col("kind") == "bare"
    before = Window.partitionBy("row").orderBy("start", "order").rowsBetween(Window.unboundedPreceding, -1)
    taken = F.coalesce(F.max(F.when(~bare, F.col("end"))).over(before), F.lit(0))
    entry = F.struct("start", "order", "kind", "end", "repositories", "owners", live.alias("live"))
    judged = (
        found.join(ownership(found), "digest").where(~bare | F.col("labeled") & live)
        .withColumn("order", F.array_position(F.array(*map(F.lit, _PATTERNS)), F.col("kind")))
        .withColumn("taken", taken).where(~bare | (F.col("start") >= F.col("taken")))
        .groupBy("row").agg(F.sort_array(F.collect_list(entry)).alias("found"))
    )
    return scanned.select("row", "doc_id").join(judged, "row", "left").select(
        "doc_id", F.coalesce("found", F.array().cast(judged.schema["found"].dataType)).alias("secrets")
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document under ``root``, with counts per kind and digests of their spans.

    A document's source owns it, and each language of a source is a repository.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = find_secrets(docs, F.concat_ws("/", "source", "lang"), F.col("source"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(secrets: str | Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_pattern = F.filter("secrets", lambda s: s["kind"] != "bare")
    return found.select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed("secrets").alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("secrets", lambda s: ~s["live"])).cast("long").alias("n_copied"),
    )
