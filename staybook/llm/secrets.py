"""Secret scans over every version of a set of texts.

Texts are content-addressed: equal texts are one blob. A ledger keeps one row
for each blob and rule version that has been scanned, with what was found.
A scan reads only blobs that some rule version has not seen yet, and joins
the findings back to every row that holds the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staybook.llm.tables import read, staged

SPANS = "array<struct<start:bigint,kind:int,end:bigint>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of `pattern`, leftmost and not overlapping,
    of which those whose `group` has at least `least` characters count.
    `version` changes whenever the pattern does, so that blobs are rescanned."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    # a run of hex digits is one match whatever its length, so short runs are skipped in the pattern
    Rule("hex", r"[0-9a-f]{24,}", least=24),
)
MORE_RULES = (
    # the whole key: up to its END line or, where that is missing, header fields, long base64 lines and a last
    # short one; loops are possessive, so that neither time nor stack grows with what does not match
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
                r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
                r"|(?:(?:\s|\\[nr])*+[A-Za-z-]++:\x20[^\r\n\\]*+(?=[\r\n\\]))*+"
                r"(?:(?:\s|\\[nr])*+[A-Za-z0-9+/=]{40,}+)*+"
                r"(?:(?:\s|\\[nr])++(?:[A-Za-z0-9+/]++={1,2}+|[A-Za-z0-9+/]++(?=\s*+(?:[\r\n\\]|\z))))?+)", version=2),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES


def _matches(text: Column, rule: Rule, number: int) -> Column:
    """Spans of one rule in code points, by adding up the lengths of the
    matches and of the text between them."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, 0)
    part = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    gaps = F.slice(F.split(text, rule.pattern, -1), 1, F.size(whole))
    lengths = F.zip_with(
        F.zip_with(gaps, whole, lambda gap, m: F.struct(
            F.length(gap).cast("long").alias("gap"), F.length(m).cast("long").alias("len"))), part,
        lambda x, p: F.struct(x["gap"].alias("gap"), x["len"].alias("len"),
                              (F.length(p) >= rule.least).alias("ok")))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("out"))
    folded = F.aggregate(lengths, start, lambda acc, m: F.struct(
        (acc["at"] + m["gap"] + m["len"]).alias("at"),
        F.when(m["ok"], F.concat(acc["out"], F.array(F.struct(
            (acc["at"] + m["gap"]).alias("start"), F.lit(number).alias("kind"),
            (acc["at"] + m["gap"] + m["len"]).alias("end"))))).otherwise(acc["out"]).alias("out")))
    return F.when(text.rlike(rule.pattern), folded["out"]).otherwise(F.array().cast(SPANS))


def blob_id(text: Column) -> Column:
    """Content address of a text; a null text is the empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_blobs(texts: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES,
               ledger: DataFrame | None = None) -> DataFrame:
    """New ledger rows `blob, kind, version, spans` for the blobs of `texts`
    that `ledger` lacks under some rule's current version. Each blob is
    scanned once however many rows hold it."""
    value = F.coalesce(F.col(text), F.lit(""))
    blobs = texts.select(blob_id(F.col(text)).alias("blob"), value.alias("_text"))
    wanted = F.array(*[F.lit(f"{r.kind}/{r.version}") for r in rules])
    if ledger is None:
        todo = blobs.withColumn("_todo", wanted)
    else:
        seen = ledger.groupBy("blob").agg(
            F.collect_set(F.concat_ws("/", "kind", "version")).alias("_seen"))
        todo = blobs.join(seen, "blob", "left").select(
            "blob", "_text",
            F.array_except(wanted, F.coalesce("_seen", F.array().cast("array<string>"))).alias("_todo")
        ).where(F.size("_todo") > 0)
    once = todo.dropDuplicates(["blob"])
    found = F.array(*[F.struct(
        F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
        F.when(F.array_contains("_todo", f"{r.kind}/{r.version}"),
               _matches(F.col("_text"), r, i)).alias("spans")) for i, r in enumerate(rules)])
    return once.select("blob", F.explode(found).alias("f")).select("blob", "f.*").where("spans is not null")


def findings_by_row(texts: DataFrame, ledger: DataFrame, text: str = "text",
                    rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`texts` with `findings`: the spans (start, kind, end) in order of start
    and then of the rules; `kind` is the rule's position. Texts that hold
    nothing get an empty array."""
    current = F.array(*[F.lit(f"{r.kind}/{r.version}") for r in rules])
    hits = ledger.where(F.size("spans") > 0) \
        .where(F.array_contains(current, F.concat_ws("/", "kind", "version"))) \
        .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("findings"))
    return texts.withColumn("_blob", blob_id(F.col(text))) \
        .join(hits.withColumnRenamed("blob", "_blob"), "_blob", "left").drop("_blob") \
        .withColumn("findings", F.coalesce("findings", F.array().cast(SPANS)))


def redact(text: Column, findings: Column, mask: str = "[secret]") -> Column:
    """The text with every span replaced by `mask`; overlapping spans become one."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    done = F.aggregate(findings, start, lambda acc, s: F.struct(
        F.greatest(acc["at"], s["end"]).alias("at"),
        F.when(s["start"] >= acc["at"], F.concat(
            acc["out"], F.substring(text, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int")),
            F.lit(mask))).otherwise(acc["out"]).alias("out")))
    rest = F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(findings) > 0, rest).otherwise(text)


def _joined(spans: Column, rules: tuple[Rule, ...]) -> Column:
    names = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the base kinds'
    spans and the list of all spans."""
    docs = read(spark, folder, "documents")
    ledger = staged(scan_blobs(docs), "ledger")
    rows = findings_by_row(docs.select("doc_id", "text"), ledger)
    base = F.filter("findings", lambda s: s["kind"] < len(BASE_RULES))
    kinds = F.transform("findings", lambda s: s["kind"])
    counts = [(F.size("findings") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{r.kind}")
              for i, r in enumerate(BASE_RULES)]
    return rows.select("doc_id", *counts, F.sha2(_joined(base, RULES), 256).alias("base_sha256"),
                       _joined(F.col("findings"), RULES).alias("spans"))
