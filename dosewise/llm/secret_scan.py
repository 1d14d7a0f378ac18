"""Find credentials in texts: known key formats, and strings whose characters look random.

Random-looking strings are found by the Shannon entropy of a sliding window.
Moving the window by one character changes two character counts, so the sum
that the entropy needs is updated from those two counts alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosewise.llm.columns import before, bind, match_spans, replace_matches

ASSIGNMENT = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
#: Whole runs of characters, so shorter ones need no look: 20 and 24 characters at least.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"

#: Strings that may hold a secret, and the window of characters judged at a time.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Least entropy in bits a character that counts as random, for hexadecimal strings and all others.
HEX_BITS, OTHER_BITS = 3.1, 3.8
#: Harmless strings that look random: UUIDs and numbers.
ALLOWED = r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$|^[0-9_=+/-]+$"
#: Words that mark a sample value; they excuse only the part between separators that they stand in.
SAMPLE = r"(?i:example|placeholder|changeme)"
PART_END = r"(?<=[=_/-])"


#: What a character adds to the sum of ``c * log2(c)`` over a window's counts when it is there for the n-th time.
GAINS = [0.0] + [n * math.log2(n) - (n - 1) * math.log2(max(n - 1, 1)) for n in range(1, WINDOW + 2)]

#: Known formats in the order of their rank, each with the test of a match.
KNOWN = {
    "assign": (ASSIGNMENT, lambda m: F.length(F.regexp_extract(m, ASSIGNMENT, 1)) >= 6),
    "access": (ACCESS_KEY, lambda m: F.lit(True)),
    "hex": (HEX_RUN, lambda m: F.lit(True)),
}


def known_secrets(text: Column) -> Column:
    """Spans of assignments (value of 6+ characters), access keys (20+) and hex strings (24+)."""
    return F.concat(*[match_spans(text, pattern, kind, rank, accept) for rank, (kind, (pattern, accept)) in enumerate(KNOWN.items())])


def peak_entropy(token: Column) -> Column:
    """Highest Shannon entropy, in bits a character, of any window in ``token``.

    With counts c in a window of w characters the entropy is
    ``log2(w) - sum(c * log2(c)) / w``; only the sum is carried along.
    """

    def slide(chars: Column) -> Column:
        gain = lambda n: F.element_at(F.array(*[F.lit(g) for g in GAINS]), n + 1)

        def step(state: Column, i: Column) -> Column:
            # The window holds characters i-WINDOW+1 .. i, counted from 1.
            window = F.array_join(F.slice(chars, F.greatest(i - WINDOW + 1, F.lit(1)), F.least(i, F.lit(WINDOW))), "")
            count = lambda c: F.least(i, F.lit(WINDOW)) - F.length(F.replace(window, c, F.lit("")))
            entering, leaving = F.get(chars, i - 1), F.get(chars, i - 1 - WINDOW)
            change = F.when(leaving.isNull(), gain(count(entering))).when(leaving == entering, 0.0).otherwise(
                gain(count(entering)) - gain(count(leaving) + 1)
            )
            grown = state["sum"] + change
            return F.struct(grown.alias("sum"), F.when(i >= WINDOW, F.least(state["least"], grown)).otherwise(state["least"]).alias("least"))

        start = F.struct(F.lit(0.0).alias("sum"), F.lit(1e9).alias("least"))
        return F.aggregate(
            F.sequence(F.lit(1), F.size(chars)), start, step,
            lambda s: F.lit(math.log2(WINDOW)) - s["least"] / F.lit(float(WINDOW)),
        )

    return bind(F.split(token, ""), slide)


def _without_samples(token: Column) -> Column:
    """``token`` without the parts that are marked as sample values."""
    others = F.filter(F.split(token, PART_END), lambda part: ~part.rlike(SAMPLE))
    return F.when(token.rlike(SAMPLE), F.array_join(others, "")).otherwise(token)


def looks_random(token: Column) -> Column:
    """Whether a candidate string has a random-looking window and is not allowed."""
    mixed = lambda m: m.rlike("[0-9]") & m.rlike("[A-Za-z]") & ~m.rlike(ALLOWED)
    least = lambda m: F.when(m.rlike("^[0-9a-fA-F]+$"), F.lit(HEX_BITS)).otherwise(F.lit(OTHER_BITS))
    return bind(_without_samples(token), lambda v: F.when(mixed(v), peak_entropy(v) >= least(v)).otherwise(F.lit(False)))


def _apart(known: Column, random: Column) -> Column:
    """All ``known`` spans and the ``random`` ones that overlap none of them, in order."""
    is_known = lambda span: span["rank"] < len(KNOWN)

    def merged(spans: Column) -> Column:
        reach = before(F.transform(spans, lambda s: F.when(is_known(s), s["end"]).otherwise(0)), lambda a, b: F.greatest(a, b))
        steps = F.arrays_zip(spans.alias("span"), reach.alias("reach"), F.slice(spans, 2, F.size(spans)).alias("after"))
        # Random spans never overlap each other, so only the next span can begin in this one.
        met = lambda i: (i["reach"] > i["span"]["start"]) | F.coalesce(is_known(i["after"]) & (i["after"]["start"] < i["span"]["end"]), F.lit(False))
        return F.transform(F.filter(steps, lambda i: is_known(i["span"]) | ~met(i)), lambda i: i["span"])

    return F.when(F.size(random) > 0, bind(F.array_sort(F.concat(known, random)), merged)).otherwise(known)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs`` (doc_id, text); other columns are ignored.

    Returns doc_id, known (spans of known formats) and spans (those and the
    random-looking strings that overlap none of them), each an array of
    ``struct(start, rank, kind, end)`` in code points by start, then kind.
    Null and empty texts have no spans; repeated rows stay repeated.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(
        "doc_id", F.array_sort(known_secrets(text)).alias("known"),
        match_spans(text, CANDIDATE, "entropy", len(KNOWN), looks_random).alias("_random"),
    )
    return found.select("doc_id", "known", _apart(F.col("known"), F.col("_random")).alias("spans"))


def redact(text: Column, mark: str = "[secret]") -> Column:
    """``text`` with ``mark`` in place of every secret, assignments with their keyword first, then random-looking strings."""
    for kind in (KNOWN["assign"], (CANDIDATE, looks_random), KNOWN["access"], KNOWN["hex"]):
        text = replace_matches(text, *kind, mark)
    return text
