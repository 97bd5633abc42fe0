"""Find secrets in texts through a trigram inverted index.

From every rule's regular expression a Boolean query over trigrams is derived:
the expression can only match where all trigrams of one of its mandatory words
occur. Postings (trigram, document) of those trigrams are built over all
documents and intersected; the expression itself runs on the remaining
candidates only. A rule without a mandatory trigram runs on every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import bound


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its expression, and how long the group holding the secret must be."""

    kind: str
    pattern: str
    ignore_case: bool = False
    value_group: int = 0
    min_chars: int = 1

    @property
    def regex(self) -> str:
        return f"(?i){self.pattern}" if self.ignore_case else self.pattern


#: The rest of a private key: all up to its END line, or else its headers and base64 lines. Line ends may be spelled \n.
#: Neither part gives back what it took, so long keys need no stack and every text is read once.
TO_END_LINE = r"(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
KEY_LINES = (
    r"(?:(?:\s|\\[rn])*+(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/=]{40,}+|[A-Za-z0-9+/=]++(?=[\x20\t]*+(?:[\r\n\\]|$))))*+"
)

#: Matches are taken leftmost first without overlap inside each kind.
RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        ignore_case=True, value_group=2, min_chars=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("private_key", rf"-----BEGIN [A-Z ]{{0,20}}PRIVATE KEY-----(?:{TO_END_LINE}|{KEY_LINES})"),
    SecretRule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abps]-[A-Za-z0-9-]{10,}"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("url_login", r"://[^\s/:@]+:[^\s/:@]+@"),
)

#: Largest number of alternative words a clause of a trigram query may have.
MAX_ALTERNATIVES = 16


def _strings(nodes) -> set[str] | None:
    """All strings that a parsed expression can match, lower-cased; None if they are too many."""
    found = {""}
    for op, arg in nodes:
        match str(op):
            case "LITERAL":
                here = {chr(arg).lower()}
            case "IN" if all(str(o) == "LITERAL" for o, _ in arg):
                here = {chr(c).lower() for _, c in arg}
            case "SUBPATTERN":
                here = _strings(arg[3])
            case "BRANCH":
                parts = [_strings(branch) for branch in arg[1]]
                here = None if None in parts else set().union(*parts)
            case "MAX_REPEAT" if arg[1] <= 8 and (one := _strings(arg[2])) and len(one) ** arg[1] <= MAX_ALTERNATIVES:
                here = {"".join(p) for n in range(arg[0], arg[1] + 1) for p in product(one, repeat=n)}
            case _:
                here = None
        if here is None or len(found) * len(here) > MAX_ALTERNATIVES:
            return None
        found = {a + b for a, b in product(found, here)}
    return found


def trigram_query(rule: SecretRule) -> list[list[frozenset[str]]]:
    """The trigrams a match must contain: for every clause, all trigrams of one of its alternatives."""
    clauses, run = [], {""}

    def close(strings: set[str]) -> None:
        if min(map(len, strings)) >= 3:
            clauses.append(sorted({frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}, key=sorted))

    for node in _parser.parse(rule.pattern):
        here = _strings([node])
        if here and len(run) * len(here) <= MAX_ALTERNATIVES:
            run = {a + b for a, b in product(run, here)}
            continue
        close(run)
        run = here or {""}
    close(run)
    return clauses


def candidates(docs: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """Per document with any candidate rule, the kinds whose trigram queries its postings meet."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule))}
    parts = sorted({part for query in queries.values() for clause in query for part in clause}, key=sorted)
    trigrams = sorted(set().union(*parts))
    within = bound(F.lower("text"), lambda text: F.array_compact(
        F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams])
    ))
    postings = docs.select("doc_id", F.explode(within).alias("trigram"))
    # Counting may only find too much (rows that share a doc_id); the expression decides in the end.
    met = postings.groupBy("doc_id").agg(
        *[F.count(F.when(F.col("trigram").isin(*part), 1)).alias(f"part{i}") for i, part in enumerate(parts)]
    )
    has = {part: F.col(f"part{i}") >= len(part) for i, part in enumerate(parts)}
    kinds = [
        F.when(reduce(Column.__and__, [reduce(Column.__or__, [has[p] for p in clause]) for clause in query]), F.lit(kind))
        for kind, query in queries.items()
    ]
    return met.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def _spans(text: Column, rule: SecretRule, place: int) -> Column:
    """The rule's matches in a text as structs (start, place of the rule, end), in code points."""
    pattern = F.lit(rule.regex)
    pieces = F.arrays_zip(
        F.transform(F.split(text, rule.regex, -1), F.length),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.value_group)), F.length),
    )

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["0"]
        end = start + F.coalesce(piece["1"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(place).alias("rule"), end.alias("end")))
        return F.struct(
            end.alias("at"),
            F.when(piece["2"] >= rule.min_chars, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    none = F.array().cast("array<struct<start:int,rule:int,end:int>>")
    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda state: state["spans"])


def scan_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, into: str = "secrets") -> DataFrame:
    """Add the secrets found in each whole text as an array of (start, rule, end), sorted.

    ``rule`` is the place in ``rules``; positions are code points, the end is
    exclusive. A null or empty text has none; documents with a null or repeated
    ``doc_id`` are scanned like all others. Other columns are kept; one named
    like ``into`` is replaced.
    """
    docs = docs.drop(into)
    found = candidates(docs, rules).select(F.col("doc_id").alias("_id"), F.col("kinds").alias("_kinds"))
    text = F.coalesce(F.col("text"), F.lit(""))
    none = F.array().cast("array<struct<start:int,rule:int,end:int>>")
    each = []
    for place, rule in enumerate(rules):
        here = text.rlike(rule.regex)
        if trigram_query(rule):
            here = F.coalesce(F.array_contains("_kinds", rule.kind), F.lit(False)) & here
        each.append(F.when(here, _spans(text, rule, place)).otherwise(none))
    return (
        docs.join(found, docs["doc_id"].eqNullSafe(found["_id"]), "left")
        .withColumn(into, F.sort_array(F.concat(*each)))
        .drop("_id", "_kinds")
    )


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; spans that overlap become one."""

    def add(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"),
        )

    rest = lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))
    whole = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add, rest)
    return F.when(F.size(spans) > 0, whole).otherwise(text)
