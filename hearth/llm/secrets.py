"""Find secrets in texts: known forms, and strings near sensitive names that nothing explains.

A string next to a name such as ``credential`` may be a secret or just another
identifier. Zstandard tells them apart: primed with common identifiers and with the
text around the string, it packs words and repetitions into few bytes, while a
random key costs about a byte for each character.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.llm.words import in_slices

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: A sensitive name, up to 24 characters that lead to a value, and the value.
SENSITIVE = re.compile(
    r"""(?:password|passwd|passphrase|pwd|secret|token|credential|private|signature|session|cookie|bearer|auth|access|key)"""
    r"""[A-Za-z_-]{0,12}["'`]?[\x20\t]{0,4}(?:[:=]|=>|\x20is\x20)?[\x20\t]{0,4}["'`]?(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{16,})""",
    re.IGNORECASE | re.ASCII)

#: What a text with any span must hold. Arrow's search for it is many times faster than Python's.
SUSPICIOUS = [r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]""", ACCESS.pattern, HEX.pattern,
              r"""(?i)(password|passwd|passphrase|pwd|secret|token|credential|private|signature|session|cookie|bearer|auth|access|key)"""
              r"""[A-Za-z_-]{0,12}["'`]?[\x20\t]{0,4}([:=]|=>|\x20is\x20)?[\x20\t]{0,4}["'`]?[A-Za-z0-9+/_=-]{16}"""]

#: Words that identifiers are made of.
IDENTIFIERS = """
access account action address admin amount application argument array async attribute authentication authorization
base64 bearer binary boolean buffer build cache callback certificate change check class client collection column command
component config connection constant container content context control cookie count create credential current
database default delete description dictionary directory document download element email enable encode environment error
event example execute expire export expression false field file filter folder format function generate global group
handler hash header history host http https identifier image import include index initialize input instance interface
internal iterator javascript json label language length level library limit list local location login manager mapping
maximum member memory message metadata method model module name network notification null number object operation option
output package parameter password path pattern permission placeholder position prefix private process production project
property protected provider public query random record reference refresh register remove report repository request reset
resource response result return schema script search section security select sequence server service session setting
signature source standard status storage string struct summary system table template temporary text timestamp title
transaction true type unique unknown update upload username validate value variable version view window
"""


def novelty(value: str, around: str, identifiers: str = IDENTIFIERS) -> float:
    """Compressed bytes for each character that ``value`` adds to what surrounds it."""
    primed = zstandard.ZstdCompressionDict((identifiers + around).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    packer = zstandard.ZstdCompressor(level=6, dict_data=primed, write_content_size=False)
    return (len(packer.compress(value.encode())) - len(packer.compress(b""))) / len(value)


def known_forms(text: str) -> list[tuple[int, int, str]]:
    """(start, place of the kind, "kind:start:end") of all assigned values, access keys and hexadecimal strings."""
    found = [("assign", m) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    found += [("access", m) for m in ACCESS.finditer(text)]
    found += [("hex", m) for m in HEX.finditer(text)]
    kinds = ["assign", "access", "hex"]
    return sorted((m.start(), kinds.index(kind), f"{kind}:{m.start()}:{m.end()}") for kind, m in found)


def novel_strings(text: str, known: list[tuple[int, int, str]], least: float, context: int) -> list[tuple[int, int, str]]:
    """Values near sensitive names that compress badly and don't overlap a known form."""
    ends = [int(span.rsplit(":", 1)[1]) for _, _, span in known]
    found, at = [], 0
    for m in SENSITIVE.finditer(text):
        start, end = m.span(1)
        while at < len(known) and ends[at] <= start:
            at += 1
        if at < len(known) and known[at][0] < end:
            continue
        around = text[max(0, start - context):start] + text[end:end + context]
        if novelty(text[start:end], around) >= least:
            found.append((start, 3, f"novel:{start}:{end}"))
    return found


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", *,
                 least_novelty: float = 0.8, context: int = 2000) -> DataFrame:
    """All spans of every text that look like a secret.

    ``assign`` is a value of twelve characters or more given to a password, secret, token
    or API key, with that name; ``access`` an access key, ``hex`` a long hexadecimal string.
    ``novel`` is any other string near a sensitive name that adds ``least_novelty``
    compressed bytes a character to the ``context`` characters on both sides of it.

    Returns id, n_assign, n_access, n_hex, base_sha256 (digest of the spans of these three
    kinds), n_novel and spans, for each row. Spans are ``kind:start:end`` in code points,
    end exclusive, in order of their start, joined by commas. Null counts as empty.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            out: dict[str, list] = {name: [] for name in ("n_assign", "n_access", "n_hex", "base_sha256", "n_novel", "spans")}
            texts = batch.column("text")
            suspicious = reduce(pc.or_, [pc.match_substring_regex(texts, pattern) for pattern in SUSPICIOUS])
            for text in pc.if_else(suspicious, texts, "").to_pylist():
                known = known_forms(text)
                novel = novel_strings(text, known, least_novelty, context)
                for place, name in enumerate(("n_assign", "n_access", "n_hex")):
                    out[name].append(sum(kind == place for _, kind, _ in known))
                out["base_sha256"].append(hashlib.sha256(",".join(span for *_, span in known).encode()).hexdigest())
                out["n_novel"].append(len(novel))
                out["spans"].append(",".join(span for *_, span in sorted(known + novel)))
            yield pa.record_batch({"id": batch.column("id")} | out)

    return docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text")) \
        .mapInArrow(find, "id long, n_assign long, n_access long, n_hex long, base_sha256 string, n_novel long, spans string") \
        .withColumnRenamed("id", id_column)
