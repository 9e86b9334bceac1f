"""Line-first cleaning: drop bad lines, then reject texts that lose too much.

Every line is judged by three rules:

* **punctuation** - prose lines hold a full sentence or end with a closing mark, where lines that wrap one
  paragraph are read as one, and few of their words carry stray symbols or repeated exclamation marks;
* **navigation** - separators such as ``|`` or ``>`` between many of the words;
* **boilerplate** - licence, copyright, cookie or sign-up phrases.

Lines that fail are removed. A document is kept if most of its words remain.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Sentence-ending marks of Unicode besides those of ASCII, and the Tibetan ones.
FULL_STOPS = (
    "\u0589\u061d-\u061f\u06d4\u0700-\u0702\u07f9\u0837\u0839\u083d\u083e\u0964\u0965\u0f0d\u0f0e\u104a\u104b\u1362\u1367\u1368"
    "\u166e\u1735\u1736\u17d4\u17d5\u1803\u1809\u1944\u1945\u1aa8-\u1aab\u1b5a\u1b5b\u1b5e\u1b5f\u1b7d\u1b7e\u1c3b\u1c3c\u1c7e\u1c7f"
    "\u203c\u203d\u2047-\u2049\u2e2e\u2e3c\u2e53\u2e54\u3002\ua4ff\ua60e\ua60f\ua6f3\ua6f7\ua876\ua877\ua8ce\ua8cf\ua92f\ua9c8\ua9c9"
    "\uaa5d-\uaa5f\uaaf0\uaaf1\uabeb\ufe52\ufe56\ufe57\uff01\uff0e\uff1f\uff61\U00010a56\U00010a57\U00010f55-\U00010f59"
    "\U00010f86-\U00010f89\U00011047\U00011048\U000110be-\U000110c1\U00011141-\U00011143\U000111c5\U000111c6\U000111cd"
    "\U000111de\U000111df\U00011238\U00011239\U0001123b\U0001123c\U000112a9\U0001144b\U0001144c\U000115c2\U000115c3"
    "\U000115c9-\U000115d7\U00011641\U00011642\U0001173c-\U0001173e\U00011944\U00011946\U00011a42\U00011a43\U00011a9b"
    "\U00011a9c\U00011c41\U00011c42\U00011ef7\U00011ef8\U00011f43\U00011f44\U00016a6e\U00016a6f\U00016af5\U00016b37"
    "\U00016b38\U00016b44\U00016e98\U0001bc9f\U0001da88"
)
# Marks that may close a sentence, also inside quotation marks or brackets.
CLOSING = tuple(".!?:;…\"'”’»)]“‘«›」』）】》〉：；؛")
# Thai and Lao are written without full stops.
SENTENCE_END = re.compile(rf"\w[.!?][\"'”’»)\]]*\s|[{FULL_STOPS}]|[\u0e01-\u0e2e\u0e81-\u0eae]")
SYMBOLS = re.compile(rb"[#*$%&|<>]")
CLUTTERED = re.compile(r"[#*$%&]{2,}|[!?]{2,}")
SEPARATORS = re.compile(r"(?:^|\s)(?:[|>»›•·/\\-]+)(?=\s|$)")
BOILERPLATE = re.compile(
    r"all rights reserved|(?:copyright|©|\(c\)) *(?:©|\(c\)|by\b|\d{4})|^\W*(?:copyright\b|©)|licensed under|terms of (?:use|service)"
    r"|(?:our|the|this|site's|see|read) privacy policy|^\W*privacy policy"
    r"|(?:we|sites?|pages?) uses? (?:\w+ )?cookies|(?:accept|enable|allow|use of) (?:\w+ )?cookies|cookie (?:policy|settings|preferences|notice)"
    r"|subscribe (?:to (?:our|this)|now|today|here)|^\W*(?:subscribe|sign up|log ?in)\b|sign up (?:for (?:our|free)|now|today|here)"
    r"|(?:please|must|to) log ?in\b|log ?in (?:or|to your)\b|(?:our|free) (?:\w+ )?newsletter"
    r"|(?:enable|requires?|activate) javascript|javascript (?:is |must be |to be )?(?:disabled|required|enabled)"
    r"|click here|^\W*read more\b|read more\W*$"
    # French
    r"|tous droits réservés|utilis(?:e|ons|ent) (?:des|les) cookies|accept(?:er|ez) (?:tous )?les cookies|gestion des cookies"
    r"|(?:notre|cette|voir la) politique de confidentialité|^\W*(?:politique de|mentions légales|conditions d['’]utilisation)"
    r"|sous licence creative|(?:abonnez|inscrivez)-vous (?:à|au|pour|maintenant|ici)|notre newsletter|cliquez ici|lire la suite\W*$"
    # German
    r"|alle rechte vorbehalten|(?:verwende[nt]|nutz(?:t|en)) (?:wir )?(?:\w+ )?cookies|cookies? (?:akzeptieren|zulassen|einstellungen)"
    r"|(?:unsere|siehe) datenschutzerklärung|^\W*(?:datenschutz|impressum|nutzungsbedingungen)|lizenziert unter"
    r"|(?:jetzt|hier|newsletter) (?:abonnieren|anmelden|registrieren)|unser(?:en)? newsletter|(?:hier klicken|klicken sie hier)"
    r"|(?:weiterlesen|mehr lesen)\W*$"
    # Spanish
    r"|(?:todos los derechos reservados|reservados todos los derechos)|(?:utiliza|usa)(?:mos|n)? cookies|aceptar (?:todas )?las cookies"
    r"|(?:nuestra|esta|ver la) política de (?:privacidad|cookies)|^\W*(?:política de|aviso legal|términos y condiciones|condiciones de uso)"
    r"|bajo (?:una |la )?licencia creative|suscríbe(?:te|se) (?:a|ahora|aquí|hoy)\b|nuestro boletín|(?:haz|haga) clic aquí|(?:leer más|seguir leyendo)\W*$",
    re.IGNORECASE,
)
# Every phrase above holds one of these; looking for them first spares most lines the slow pattern.
HINTS = (
    "rights reserved", "copyright", "©", "(c)", "licen", "terms of", "privacy policy", "cookie", "subscribe", "sign up", "log in", "login",
    "newsletter", "javascript", "click here", "read more",
    "tous droits", "politique de", "mentions légales", "conditions d", "abonnez", "inscrivez", "cliquez", "lire la suite",
    "vorbehalten", "datenschutz", "impressum", "nutzungsbedingungen", "lizenziert", "abonnieren", "anmelden", "registrieren", "klicken",
    "weiterlesen", "mehr lesen",
    "derechos", "política de", "aviso legal", "términos y", "condiciones de", "suscríbe", "boletín", "clic aquí", "leer más", "seguir leyendo",
)
FIELDS = {
    "n_words": pa.int64(),
    "word_chars": pa.int64(),
    "n_symbols": pa.int64(),
    "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(),
    "base_failed": pa.bool_(),
    "kept": pa.bool_(),
    "clean_text": pa.string(),
}
SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, clean_text string"


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside a run of ``window`` words that occurs twice or more in the text."""
    runs = list(zip(*(words[i:] for i in range(window))))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    covered = end = 0
    for start, run in enumerate(runs):
        if counts[run] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def holds_sentence(text: str) -> bool:
    return text.rstrip().endswith(CLOSING) or bool(SENTENCE_END.search(text))


def punctuated_lines(lines: list[str]) -> list[bool]:
    """For every line whether it is part of a punctuated text.

    A line that stops within a sentence goes on in the next one, unless a blank line follows or
    it is under half as long as is usual between blank lines, as titles and menu entries are.
    """
    good = [holds_sentence(line) for line in lines]
    if all(good):
        return good
    start = 0
    for end in range(len(lines) + 1):
        if end < len(lines) and lines[end].strip():
            continue
        if not all(good[start:end]):
            sizes = [len(line) for line in lines[start:end]]
            usual = sorted(sizes)[len(sizes) // 2]
            for i in range(end - 2, start - 1, -1):
                good[i] = good[i] or (good[i + 1] and 2 * sizes[i - start] >= usual)
            for i in range(start + 1, end):  # the last words of a sentence that began further up
                before = lines[i - 1].rstrip()
                good[i] = good[i] or (good[i - 1] and not before.endswith(CLOSING) and 2 * sizes[i - 1 - start] >= usual)
        start = end + 1
    return good


def is_boilerplate(line: str) -> bool:
    lower = line.lower()
    return any(hint in lower for hint in HINTS) and bool(BOILERPLATE.search(line))


def line_fails(line: str, n_words: int, punctuated: bool) -> bool:
    """Whether a line with words fails the punctuation, navigation or boilerplate rule."""
    if not punctuated:
        return True
    if 3 * len(CLUTTERED.findall(line)) > n_words:
        return True
    if 4 * len(SEPARATORS.findall(line)) > n_words:
        return True
    return n_words <= 30 and is_boilerplate(line)


def judge(text: str, most_lost: float) -> tuple:
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()  # for bytes: blank, tab, line feed, vertical tab, form feed, return
    n_words = len(words)
    word_chars = len(b"".join(words).decode("utf-8", "surrogatepass"))
    seen, dup_lines, lost, good = set(), 0, 0, []
    lines = text.split("\n")
    for line, punctuated in zip(lines, punctuated_lines(lines)):
        n = len(line.encode("utf-8", "surrogatepass").split())
        if n:
            dup_lines += line in seen
            seen.add(line)
            if line_fails(line, n, punctuated):
                lost += n
                continue
        good.append(line)
    repeats = repeated_words(words)
    base_failed = n_words < 10 or 100 * repeats > 20 * n_words
    kept = not base_failed and lost <= most_lost * n_words
    return n_words, word_chars, len(SYMBOLS.findall(raw)), dup_lines, repeats, base_failed, kept, "\n".join(good)


def apply_rules(docs: DataFrame, most_lost: float = 0.5) -> DataFrame:
    """Add text counts, ``base_failed``, ``kept`` and ``clean_text`` to every document.

    ``base_failed`` marks texts under ten words and texts of which over a fifth of the
    words lie in repeated five-word runs. ``kept`` is false for those, and where over
    ``most_lost`` of the words stood in failing lines. ``clean_text`` is the text
    without failing lines. A null text counts as empty and is not kept. Added columns
    replace columns with the same names; repeated rows are judged alike.
    """
    docs = docs.drop(*FIELDS)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(t or "", most_lost) for t in batch.column("text").to_pylist()]
            added = [pa.array(c, t) for c, t in zip(zip(*found), FIELDS.values())] if found else [pa.array([], t) for t in FIELDS.values()]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, *FIELDS])

    return docs.mapInArrow(rows, T.StructType([*docs.schema.fields, *T.StructType.fromDDL(SCHEMA).fields]))


def clean_documents(docs: DataFrame, most_lost: float = 0.5) -> DataFrame:
    """Kept documents with their clean text, in the columns of ``docs``."""
    kept = apply_rules(docs, most_lost).where("kept").withColumn("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)
