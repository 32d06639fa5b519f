"""Find credentials in text.

Three patterns find secrets by their form: assignments to names such as ``password``, cloud
access keys and long hex strings.  A fourth search finds secrets of unknown form: each long
string near a sensitive word, and each line that continues a secret, is compressed by zstandard
primed with a dictionary of common identifiers and ordinary text, and with the text around it.  Names,
paths and words in any of several languages cost few bytes beyond what their surroundings cost; a
random secret costs more than its length in characters of ordinary text would, and is reported.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablehistory.llm.texts import column, with_text_columns

KINDS = ("assign", "access", "hex", "novel")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")

SENSITIVE = re.compile(
    r"authorization|bearer|credential|passphrase|passwd|password|private|secret|signature|token|api_?key|access_?key",
    re.IGNORECASE | re.ASCII,
)

#: A string that may be secret, without the letter of an escaped line end before it.
STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])(?:(?<=\\)[nrt])?([A-Za-z0-9+/_=-]{20,})")
LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Its parts, such as a name and a value, with equals signs at their end only.
PART = re.compile(r"[A-Za-z0-9+/_-]{20,}(?:=+(?![A-Za-z0-9+/_=-]))?")

#: What stands between the lines of a wrapped string: line ends, also escaped ones, quotes and comment signs.
BREAK = r"(?:\\[nrt]|[^A-Za-z0-9]){1,24}"
WRAPPED = re.compile(BREAK)
#: The short last line of a wrapped key.
LAST_LINE = re.compile(rf"{BREAK}?([A-Za-z0-9+/]{{1,19}}=*)(?={BREAK}?-----END)")

#: Names that are common in code and settings; strings made of them are not secret.
IDENTIFIERS = (
    "access account address admin api application array auth authorization base64 bearer boolean bucket buffer cache "
    "callback certificate class client cloud config configuration connection const content context controller cookie "
    "create credentials data database default delete description development dictionary document element encoding "
    "endpoint environment error event example exception export false file filename function generate handler hash "
    "header host http https identifier import index information input instance integer interface internal key "
    "language length library local manager message metadata method model module name network null number object "
    "option output package parameter password path pattern permission placeholder policy port private production "
    "profile project property protocol provider proxy public query read reference region registry repository request "
    "resource response return role schema secret security select sequence server service session setting signature "
    "source staging static status storage string system table target template test thread time timestamp token true "
    "type undefined unique update upload user username value variable version virtual window workspace write your "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 xxxxxxxxxxxxxxxx 0000000000000000"
)
#: Made-up lines in several languages, addresses, paths and code: the words and the letter frequencies of ordinary text.
ORDINARY = """
The committee will publish its report next week, and readers are invited to send their comments before the end of the month.
After the storm the ferry was late again; nobody on the island knew whether the doctor would arrive in time.
Most of these questions have a simple answer, although the reasons behind it are rarely explained in the handbook.
Die Verwaltung der Stadt hat gestern beschlossen, die Versicherung der Gesellschaft für ein weiteres Jahr zu übernehmen.
Wissenschaftliche Untersuchungen zeigen, dass Schifffahrt und Wirtschaft zwischen den beiden Ländern zugenommen haben.
La municipalité a annoncé que les travaux commenceront après les vacances, lorsque les élèves seront revenus de la montagne.
Les voyageurs attendaient devant la gare, mais aucun train ne pouvait partir avant la fin de la matinée.
El ayuntamiento informó que las obras de la estación terminarán antes del verano y que no habrá retrasos importantes.
Nuestra investigación demuestra que los habitantes prefieren caminar cuando las calles están limpias y tranquilas.
A câmara municipal anunciou que a construção da ponte será concluída depois das chuvas, segundo a informação publicada.
https://www.example.com/news/politics/government-announces-new-measures-for-housing-and-energy.html
https://docs.example.org/en/latest/user-guide/getting-started/installation-and-configuration/index.html
/usr/local/share/applications/resources/templates/default-settings/application.properties
public static void main(String[] arguments) throws IllegalArgumentException { return new AbstractConfigurationProvider(); }
def find_customer_by_address(self, customer_id, include_inactive=False): raise NotImplementedError("not supported")
import org.example.context.annotation.ConditionalOnMissingBean; private final TransactionManagerFactory managerFactory;
const responseHandler = async (request, options) => { console.log('Connection refused'); await database.findOneAndUpdate(query); };
"""
LETTER = re.compile("[A-Za-z]")
#: Where a name in mixed case begins its next word.
NEXT_WORD = re.compile("(?<=[a-z0-9])(?=[A-Z])")
#: Characters around a string that its size is measured against, and around a sensitive word that are searched.
AROUND = 160

#: A text without any of these (in lower case) cannot match ``ASSIGN``, or hold a word of ``SENSITIVE``.
ASSIGN_HINTS = ("passw", "secret", "token", "api")
SENSITIVE_HINTS = (*ASSIGN_HINTS, "authorization", "bearer", "credential", "passphrase", "private", "signature", "access")


class Span(NamedTuple):
    """A finding in code points, end exclusive; spans sort by start, then kind as listed in ``KINDS``."""

    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


def pattern_spans(text: str) -> list[Span]:
    found = []
    lowered = text.lower()
    if any(x in lowered for x in ASSIGN_HINTS):
        found += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def novelty_meter() -> Callable[[str, int, int], float]:
    """A function of (text, start, end): bits that the string adds to its compressed surroundings, per character.

    Letters are compared in lower case with words parted, as names are written in many ways.  Reversed
    ordinary text goes before the surroundings: it repeats nothing of the dictionary, so letters cost what they
    cost in ordinary text, and rare ones more.  Other long strings do not count as surroundings, so a secret
    given twice, or among others, costs as much as one given once.
    """
    plain = lambda part: NEXT_WORD.sub("_", part).lower()
    known = zstandard.ZstdCompressionDict(plain(ORDINARY + IDENTIFIERS).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    primed = zstandard.ZstdCompressor(level=6, dict_data=known, write_checksum=False, write_content_size=False)
    letters = ORDINARY.lower()[::-1]
    size = lambda part: len(primed.compress((letters + plain(part)).encode()))

    def novelty(text: str, start: int, end: int) -> float:
        value = text[start:end]
        # Copies of the string nearby are blanked out, even those that reach into the surroundings only in part.
        blanked = lambda part: part.replace(value, " " * len(value))
        before, after = blanked(text[max(0, start - AROUND - len(value)) : start]), blanked(text[end : end + AROUND + len(value)])
        around = LONG.sub(" ", before[-AROUND:] + " " + after[:AROUND]) + " "
        return 8 * (size(around + value) - size(around)) / len(value)

    return novelty


def joined(spans: list[Span]) -> tuple[list[int], list[int]]:
    """Starts and ends of the stretches that sorted spans cover."""
    starts, ends = [], []
    for span in spans:
        if ends and span.start < ends[-1]:
            ends[-1] = max(ends[-1], span.end)
        else:
            starts.append(span.start)
            ends.append(span.end)
    return starts, ends


def secret_finder(least_novelty: float = 7.0) -> Callable[[str], list[Span]]:
    """A function from a text to all its spans, in order.  Novel spans never overlap those of the patterns.

    Names, paths and long words of ordinary text add up to six bits a character, random letters and digits seven
    or more.  Strings without a letter are numbers or rules and are never novel.
    """
    novelty = novelty_meter()

    def find(text: str) -> list[Span]:
        base = pattern_spans(text)
        lowered = text.lower()
        if not any(x in lowered for x in SENSITIVE_HINTS):
            return base
        starts, ends = joined(base)
        is_free = lambda start, end: bisect_right(ends, start) == bisect_right(starts, end - 1)
        is_novel = lambda start, end: is_free(start, end) and LETTER.search(text, start, end) and novelty(text, start, end) >= least_novelty
        words = [m.span() for m in SENSITIVE.finditer(text)]
        novel, word, last = [], 0, None
        for m in STRING.finditer(text) if words else ():
            start, end = m.span(1)
            while word < len(words) and words[word][1] + AROUND <= start:
                word += 1
            near = word < len(words) and words[word][0] - AROUND < end
            if not near and not (last and start - last <= 24 and WRAPPED.fullmatch(text, last, start)):
                continue
            parts = [x.span() for x in PART.finditer(text, start, end)]
            found = [x for x in parts if is_novel(*x)] or [x for x in [(start, end)] if parts != [x] and is_novel(*x)]
            if found:
                last = end
                if (rest := LAST_LINE.match(text, end)) and is_free(*rest.span(1)):
                    found.append(rest.span(1))
            novel += [Span(at, 3, to) for at, to in found]
        return sorted(base + novel)

    return find


SPAN_TYPE = T.ArrayType(
    T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])
)


def with_secrets(docs: DataFrame, text_column: str = "text", keep_text: bool = True) -> DataFrame:
    """Append ``secrets``, the array of (kind, start, end) found in each text.

    A null or empty text has none, an empty table gives no rows, and a column called ``secrets`` is replaced.
    """

    def make() -> Callable[[pa.Array], list]:
        find = secret_finder()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

        def compute(texts: pa.Array) -> list:
            found = [[(KINDS[s.kind], s.start, s.end) for s in find(x or "")] for x in texts.to_pylist()]
            return [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in found], kind)]

        return compute

    return with_text_columns(docs, text_column, [T.StructField("secrets", SPAN_TYPE)], make, keep_text)


def redacted(docs: DataFrame, text_column: str = "text", mark: str = "[REDACTED]") -> DataFrame:
    """Replace each secret by ``mark``; overlapping secrets become one mark, and a null text stays null."""

    def make() -> Callable[[pa.Array], list]:
        find = secret_finder()

        def clean(text: str | None) -> str | None:
            if not text:
                return text
            parts, at = [], 0
            for span in find(text):
                if span.start >= at:
                    parts += [text[at : span.start], mark]
                at = max(at, span.end)
            return "".join([*parts, text[at:]])

        return lambda texts: [pa.array([clean(x) for x in texts.to_pylist()], pa.string())]

    changed = with_text_columns(docs, text_column, [T.StructField(text_column, T.StringType())], make)
    return changed.select(*map(column, docs.columns))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in each document: counts and a digest of those found by form, and the list of all spans."""
    found = with_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), keep_text=False)
    by_form = F.filter("secrets", lambda s: s["kind"] != "novel")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(by_form), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
