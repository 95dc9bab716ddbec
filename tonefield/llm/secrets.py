"""Secrets in texts: explicit patterns, and random strings told by character Markov models.

Three patterns find assigned secrets, access keys and long hexadecimal strings. Beyond them, any long
unbroken string is scored by two character models, one of random strings and one of ordinary
identifiers and words. A string whose log-likelihood ratio is high enough is reported as ``random``.

All work is done in column expressions: no text is exploded or shuffled. Defined results: a null text
is an empty one and has no secrets; equal rows are reported separately.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonefield.sources.tables import read_table

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Kind, pattern, group that holds the secret, and the least length of that group.
PATTERNS = (
    ("assign", ASSIGN, 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Characters that the models know, by code; others share the first place.
FIRST, LAST = 32, 126
SIZE = LAST - FIRST + 1
#: A random string must be this many times likelier than an ordinary one, in natural logarithms.
LEAST_RATIO = 12.0
#: Documents whose words teach the model of ordinary strings.
SAMPLE_DOCUMENTS = 2000


def _code(char: str) -> str:
    return f"(case when ascii({char}) between {FIRST} and {LAST} then ascii({char}) - {FIRST} else 0 end)"


def log_ratios(samples: DataFrame) -> list[float]:
    """Log of (probability among random strings / among ordinary ones) for each pair of characters.

    ``samples`` has ``string`` and ``is_random``. Each model is a first-order Markov chain with add-one
    smoothing. The driver receives the counts of ``2 x SIZE x SIZE`` pairs at most.
    """
    chars = samples.filter("string is not null").select("is_random", F.split("string", "").alias("c"))
    pairs = chars.select("is_random", F.explode(F.expr(
        f"transform(slice(c, 2, size(c)), (x, i) -> {_code('c[i]')} * {SIZE} + {_code('x')})")).alias("pair"))
    counts = {(r[0], r[1]): r[2] for r in pairs.groupBy("is_random", "pair").count().collect()}

    def logs(kind: bool) -> list[float]:
        out = []
        for a in range(SIZE):
            row = [counts.get((kind, a * SIZE + b), 0) + 1 for b in range(SIZE)]
            out += [math.log(n / sum(row)) for n in row]
        return out

    return [a - b for a, b in zip(logs(True), logs(False))]


def ratio(string: str, ratios: list[float]) -> str:
    """SQL for the log-likelihood ratio of a string column."""
    table = ",".join(f"{x:.4f}" for x in ratios)
    return (
        f"aggregate(split({string}, ''), named_struct('last', -1, 'sum', 0D), (a, x) -> named_struct("
        f"'last', {_code('x')}, 'sum', a.sum + if(a.last < 0 or x = '', 0D, "
        f"cast(split('{table}', ',') as array<double>)[a.last * {SIZE} + {_code('x')}])), a -> a.sum)"
    )


def _spans(kind: int, keep: str) -> Column:
    """Spans of the hits that ``keep`` accepts, from the text's pieces between hits (``gap``)."""
    return F.expr(f"""
        if(size(hit{kind}) = 0, cast(array() as array<struct<start: int, kind: int, end: int>>), aggregate(
            transform(hit{kind}, (h, i) -> struct(length(gap{kind}[i]) as gap, length(h) as size, {keep} as keep)),
            struct(0 as at, cast(array() as array<struct<start: int, kind: int, end: int>>) as found),
            (a, s) -> struct(a.at + s.gap + s.size as at, if(s.keep, concat(a.found, array(
                struct(a.at + s.gap as start, {kind} as kind, a.at + s.gap + s.size as end))), a.found) as found),
            a -> a.found))""")


def _written(spans: str, names: list[str]) -> str:
    kinds = ", ".join(f"'{n}'" for n in names)
    return (f"array_join(transform(array_sort({spans}), s -> concat(array({kinds})[s.kind], ':', s.start, ':', s.end)), ',')")


def find_secrets(docs: DataFrame, ratios: list[float], least_ratio: float = LEAST_RATIO) -> DataFrame:
    """Spans of secrets in ``docs`` (doc_id, text), in characters, end exclusive.

    ``base`` holds the spans of the patterns and ``spans`` those and the random strings that overlap
    none of them, each as an array of (start, kind, end).
    """
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    patterns = [*(p for _, p, _, _ in PATTERNS), CANDIDATE]
    hits = {f"hit{k}": F.regexp_extract_all("text", F.lit(p), F.lit(0)) for k, p in enumerate(patterns)}
    values = F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2))
    found = found.withColumns(hits)
    gaps = {f"gap{k}": F.when(F.size(f"hit{k}") > 0, F.split("text", p, -1)) for k, p in enumerate(patterns)}
    found = found.withColumns(gaps | {"value0": F.when(F.size("hit0") > 0, values)})
    keeps = [f"length({'value0[i]' if group else 'h'}) >= {least}" for _, _, group, least in PATTERNS]
    spans = {f"span{k}": _spans(k, keep) for k, keep in enumerate([*keeps, f"{ratio('h', ratios)} >= {least_ratio}"])}
    base = F.concat(*(f"span{k}" for k in range(len(PATTERNS))))
    more = F.expr(f"filter(span{len(PATTERNS)}, r -> not exists(base, b -> b.start < r.end and r.start < b.end))")
    return found.withColumns(spans).withColumn("base", base).select("doc_id", "base", F.concat("base", more).alias("spans"))


def labelled_strings(docs: DataFrame, n: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Strings that teach the models, from ``n`` documents at most (the lowest hashes of ``doc_id``).

    Digests of the ids, written in several alphabets, are random; the words of the texts, less those
    with long runs of digits, are ordinary.
    """
    ids = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n).distinct()
    digest = F.sha2(F.col("doc_id").cast("string"), 256)
    encoded = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    random = ids.select(F.explode(F.array(digest, encoded, F.upper(encoded), F.upper(digest))).alias("string"), F.lit(True).alias("is_random"))
    words = docs.join(F.broadcast(ids), "doc_id", "left_semi").select(
        F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("string"), F.lit(False).alias("is_random"))
    return random.union(words.filter("not string rlike '[0-9][^0-9]*[0-9][^0-9]*[0-9]'"))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    names = [*(p[0] for p in PATTERNS), "random"]
    counts = [
        F.expr(f"cast(size(filter(base, s -> s.kind = {k})) as long)").alias(f"n_{name}")
        for k, name in enumerate(names[:-1])
    ]
    return find_secrets(docs, log_ratios(labelled_strings(docs))).select(
        "doc_id", *counts, F.sha2(F.expr(_written("base", names)), 256).alias("base_sha256"),
        F.expr(_written("spans", names)).alias("spans"))
