"""Find secrets in texts, and tell live ones from examples that everybody copies.

Three kinds of secrets are found by their form: values assigned to a name such
as ``password`` or ``api_key``, access ids, and long hexadecimal numbers.  Other
long tokens of mixed letters and digits are candidates.  How a value is spread
over the corpus decides about them: one that several owners have is
a copied example, and one that a single owner has looks live and is reported as
``owned``.  Values are compared by their hash and never stored in plain text.

Only DataFrame functions are used.  A text of any length gives one row per match,
and positions are running sums over these rows.  Values that fill a large share
of the corpus are counted before they are shuffled and joined over many tasks.

Missing texts have no secrets, and a missing owner counts as one owner.  Rows
with equal ids count as one document with the matches of all its texts.  An
empty table gives no rows, and other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.llm.shared import stored
from creditlake.operators.joins import spread_join

# What each kind of match looks like, and the part of it that is the secret.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2),
    "access": (r"AKIA[A-Z0-9]+", 0),
    "hex": (r"[0-9a-f]{24,}", 0),
    "owned": (r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}", 0),
}
BASE_KINDS = ["assign", "access", "hex"]
SHORTEST = {"assign": 6, "access": 20, "hex": 24, "owned": 20}
# A live credential has this many digits and different characters at least; words and paths have fewer.
MIN_DIGITS, MIN_DIFFERENT = 3, 12
# A value that this many owners have is an example.
EXAMPLE_OWNERS = 2


def _looks_random(value: Column) -> Column:
    digits = F.length(value) - F.length(F.translate(value, "0123456789", ""))
    letters = value.rlike("[A-Za-z]") & (value.rlike("[A-Z]") | ~value.rlike("[/_-]"))
    return (digits >= MIN_DIGITS) & letters & (F.size(F.array_distinct(F.split(value, ""))) >= MIN_DIFFERENT)


def candidates(docs: DataFrame, id_col: str, text_col: str, owner_col: str) -> DataFrame:
    """(id, owner, kind, start, end, value): every match that is long enough; ``kind`` is a place in ``PATTERNS``.

    ``start`` and ``end`` count code points, and ``value`` is the secret's hash.
    """
    text = F.col(f"`{text_col}`")
    # The text between two matches and the matches themselves, in turn, tell where each match is.
    found = [
        F.when(text.rlike(pattern), F.struct(
            F.lit(place).alias("kind"),
            F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.transform(F.split(text, pattern, -1), F.length).alias("gap")).alias("parts")))
        for place, (pattern, _) in enumerate(PATTERNS.values())
    ]
    matches = (
        docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{owner_col}`").alias("owner"), F.xxhash64(text).alias("text"),
                    F.explode(F.array_compact(F.array(*found))).alias("found"))
        .select("id", "owner", "text", "found.kind", F.posexplode("found.parts").alias("place", "part"))
        .filter("part.match IS NOT NULL")
        .select("id", "owner", "text", "kind", "place", "part.match", "part.gap")
    )
    so_far = Window.partitionBy("id", "owner", "text", "kind").orderBy("place")
    value, shortest, group = F.col("match"), F.lit(0), F.lit(0)
    for place, (kind, (pattern, part)) in enumerate(PATTERNS.items()):
        here = F.col("kind") == place
        value = F.when(here, F.regexp_extract("match", pattern, part)).otherwise(value) if part else value
        shortest = F.when(here, SHORTEST[kind]).otherwise(shortest)
    size = F.length("match")
    placed = matches.repartition("id").distinct().select(
        "id", "owner", "kind", F.sum(F.col("gap") + size).over(so_far).alias("end"), size.alias("size"), value.alias("value"),
        shortest.alias("shortest"))
    kept = placed.filter((F.length("value") >= F.col("shortest"))
                         & ((F.col("kind") < len(BASE_KINDS)) | _looks_random(F.col("value"))))
    return kept.select("id", "owner", "kind", (F.col("end") - F.col("size")).alias("start"), "end",
                       F.md5(F.col("value").cast("binary")).alias("value"))


def value_spread(found: DataFrame) -> DataFrame:
    """(value, n_documents, n_owners): how many documents and owners have each value."""
    by_document = found.select("value", "owner", "id").distinct()
    by_owner = by_document.groupBy("value", "owner").agg(F.count(F.lit(1)).alias("documents"))
    return by_owner.groupBy("value").agg(F.sum("documents").alias("n_documents"), F.count(F.lit(1)).alias("n_owners"))


def judged(found: DataFrame) -> DataFrame:
    """``found`` with ``is_example``: whether several owners have the value."""
    examples = value_spread(found).filter(F.col("n_owners") >= EXAMPLE_OWNERS).select("value", F.lit(True).alias("is_example"))
    return spread_join(found, examples, ["value"], how="left").withColumn("is_example", F.coalesce("is_example", F.lit(False)))


def scan_secrets(docs: DataFrame, id_col: str, text_col: str, owner_col: str) -> DataFrame:
    """(id, kind, start, end, is_example) for each secret: all base matches, and live-looking tokens apart from them."""
    found = judged(stored(candidates(docs, id_col, text_col, owner_col), "secrets"))
    is_base = F.col("kind") < len(BASE_KINDS)
    order = Window.partitionBy("id").orderBy("start", "kind", "end")
    before = F.max(F.when(is_base, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(is_base, F.col("start"))).over(order.rowsBetween(0, Window.unboundedFollowing))
    apart = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))
    return found.withColumn("apart", apart).filter(is_base | (F.col("apart") & ~F.col("is_example"))).select(
        "id", F.element_at(F.array(*map(F.lit, PATTERNS)), F.col("kind") + 1).alias("kind"),
        F.col("kind").alias("place"), "start", "end", "is_example")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its secrets as ``kind:start:end``, how many of each kind, and how many are live or examples."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = scan_secrets(docs, "doc_id", "text", "source")
    span = F.struct("start", "place", "kind", "end")
    is_base = F.col("kind").isin(BASE_KINDS)
    all_rows = docs.select(F.col("doc_id").alias("id")).unionByName(found, allowMissingColumns=True)
    return all_rows.groupBy(F.col("id").alias("doc_id")).agg(
        *[F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(_listed(F.collect_list(F.when(is_base, span))), 256).alias("base_sha256"),
        _listed(F.collect_list(F.when(F.col("kind").isNotNull(), span))).alias("spans"),
        F.count_if(~F.col("is_example")).alias("n_live"),
        F.count_if(F.col("is_example")).alias("n_examples"),
    )
