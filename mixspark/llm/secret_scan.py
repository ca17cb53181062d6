"""Find secrets in every version of many texts, reading each different text once per rule version."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixspark.session import materialize
from mixspark.sources.warehouse import table_exists


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``value`` has ``least`` characters or more.

    Raise ``version`` whenever the rule changes, so that texts are scanned for it again.
    """

    name: str
    pattern: str
    value: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


#: Assigned passwords and keys, access key ids, long hexadecimal runs, private keys and service tokens.
#: A short value uses up its place in the text, so its length is checked after the match.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}"),
)

_SPANS = "array<struct<rule:string,start:int,end:int>>"
LEDGER_SCHEMA = f"blob binary, rules array<string>, spans {_SPANS}"


def _matches(rule: Rule) -> Column:
    """All matches of a rule in ``text``: what precedes each, its length, and whether it is long enough."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all("text", pattern, F.lit(0))
    values = F.regexp_extract_all("text", pattern, F.lit(rule.value)) if rule.value else found
    pieces = F.slice(F.split("text", rule.pattern, -1), F.lit(1), F.size(found))
    return F.transform(
        F.arrays_zip(pieces.alias("gap"), found.alias("match"), values.alias("value")),
        lambda m: F.struct(F.length(m["gap"]).alias("gap"), F.length(m["match"]).alias("size"), (F.length(m["value"]) >= rule.least).alias("secret")),
    )


def _scan(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger entries of ``texts (blob, text, rules)``, one row per blob, for the rules named in each row."""
    found = [
        F.struct(F.lit(r.key).alias("rule"), F.when(F.array_contains("rules", r.key) & F.col("text").rlike(r.pattern), _matches(r)).alias("matches"))
        for r in rules
    ]
    per_rule = texts.select("blob", "rules", F.inline_outer(F.filter(F.array(*found), lambda r: r["matches"].isNotNull())))
    places = per_rule.select("blob", "rules", "rule", F.posexplode_outer("matches").alias("i", "m"))
    so_far = Window.partitionBy("blob", "rule").orderBy("i")
    ends = places.select("blob", "rules", "rule", "m", F.sum(F.col("m.gap") + F.col("m.size")).over(so_far).cast("int").alias("end"))
    span = F.struct("rule", (F.col("end") - F.col("m.size")).alias("start"), "end")
    return ends.groupBy("blob").agg(F.first("rules").alias("rules"), F.collect_list(F.when(F.col("m.secret"), span)).cast(_SPANS).alias("spans"))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Add ``spans``, the secrets of each row's ``text``, and ``blob``, the SHA-256 of its content.

    ``versions`` holds any versions of any files, one row each. The ledger, a folder that the
    first call creates, remembers which content was scanned for which version of which rule
    and what was found, never the text itself. Only unseen pairs are scanned, once for all
    copies, and findings are joined back to every row with that content. An interrupted call
    leaves the ledger as it was or complete, and can be repeated.

    A span is ``kind, start, end`` in characters, the end exclusive; the matches of one rule
    don't overlap. Spans are sorted by start, then in the order of ``rules``. A null text counts
    as empty and has no spans; repeated rows stay. Columns named ``blob`` or ``spans`` are replaced.
    New content is found by a broadcast of at most ``max_broadcast_rows`` digests, else by a join.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = versions.drop("blob", "spans").withColumn("blob", F.unhex(F.sha2(text.cast("binary"), 256)))

    def entries() -> DataFrame:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger) if table_exists(spark, ledger) else spark.createDataFrame([], LEDGER_SCHEMA)

    seen = entries().groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    missing = F.array_except(F.array(*[F.lit(r.key) for r in rules]), F.coalesce("seen", F.array().cast("array<string>")))
    unseen = materialize(keyed.select("blob").distinct().join(seen, "blob", "left").select("blob", missing.alias("rules")).where("size(rules) > 0"), "unseen-blobs")
    count = unseen.count()
    if count:
        texts = keyed.select("blob", text.alias("text"))
        if count <= max_broadcast_rows:
            texts = texts.join(F.broadcast(unseen.select("blob")), "blob", "left_semi")
        # Copies are dropped before the shuffle as well as after it.
        once = texts.groupBy("blob").agg(F.first("text").alias("text"))
        _scan(once.join(unseen, "blob"), rules).write.mode("append").parquet(ledger)

    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.key), F.struct(F.lit(i).alias("order"), F.lit(r.name).alias("kind")))])
    current = F.filter(F.array_distinct(F.flatten(F.collect_set("spans"))), lambda s: s["rule"].isin([r.key for r in rules]))
    ranked = F.array_sort(F.transform(current, lambda s: F.struct(s["start"].alias("start"), order[s["rule"]]["order"].alias("order"), s["end"].alias("end"), order[s["rule"]]["kind"].alias("kind"))))
    spans = F.transform(ranked, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    found = entries().where("size(spans) > 0").groupBy("blob").agg(spans.alias("spans"))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return keyed.join(found, "blob", "left").select(*[F.col(f"`{c}`") for c in keyed.columns], F.coalesce("spans", none).alias("spans"))
