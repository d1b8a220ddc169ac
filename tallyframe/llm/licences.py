"""Find licences by the sentences they are made of.

A text is cut into sentences, and each one is normalised and looked up among
known licence sentences. Rules name the licence for a sequence of sentence
identifiers; they are tried in order, and a rule takes the sentences it
matches, so a licence's full text is not reported again as a shorter notice.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tallyframe.llm.licence_texts import TEXTS

# Ends of sentences, lines without words (in comments they hold marks) and list
# numbers; "v. 2.0" does not end a sentence. "See the file LICENSE" begins one.
_END = re.compile(r"(?<!\bv)[.!?:;]\s|\n[\W_]*\n|(?<!\S)\(?(?:\d+[.)]|(?:[a-z]|[ivx]+)\))\s|\s(?=see\s)")
# What turns the notice after it into its opposite.
_NOT = re.compile(r"\b(?:not|never|no\s+longer|cannot|\w+n['’]t)[ \t]*(?:\s[ \t]*"
                  r"(?:be|been|being|currently|yet|now|itself))*[ \t]*\s[ \t]*$", re.I)


def _notice(match: re.Match) -> str:
    if _NOT.search(match.string, max(0, match.start() - 50), match.start()):
        return f"not {match[0]}"  # known by this word even if a line begins here
    return "\n\nLicensed under "


# Wordings that differ in whom or what they name: a word they hold, and what they are read as.
_SAME = [
    ("endorse", re.compile(r"\b(?:neither\W+the\W+names?\W+of\b.{1,1000}?\W+may\W+be"
                r"|the\W+names?\W+of(?:\W+\w+){1,8}?\W+may\W+not\W+be)\W+used\W+to\W+endorse\b", re.I | re.S),
     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse"),
    ("extent", re.compile(r"\bto\W+the\W+extent\W+possible\W+under\W+law\b.{1,1000}?\W+(?:has|have)\W+waived\W+all\W+copyright"
                r"\W+and\W+related\W+or\W+neighbou?ring\W+rights\W+to\b", re.I | re.S),
     "To the extent possible under law, the author has waived all copyright and related or neighboring rights to. "),
    # A choice of two licences, and a line of a file's description, are notices of their own.
    ("under either", re.compile(r"\bunder\s+either\s+(?:of\s+)?([\w\s,.()-]{1,80}?),?\s+or\s+(?:the\s+)?"
                     r"([\w\s,.()-]{1,80}?),?\s+\(?at\s+your\s+option\b", re.I),
     r"under \1.\n\nLicensed under \2.\n\n"),
    ("license:", re.compile(r"^[^\w\n]*license:[ \t]*(\w.{0,80})$", re.I | re.M), r"\n\nLicensed under \1\n\n"),
    # A notice begins with its verb, whatever is licensed.
    ("under", re.compile(r"\b(?:licen[sc]ed|released|distributed|(?:made\W+)?available)\W+under\W+"
                r"(?:the\W+terms\W+of\W+)?(?:(?:an?|the)\W+)?", re.I), _notice),
    # The version may stand in a paragraph of its own under the title.
    ("version", re.compile(r"\blicense[\W_]+(version\s+\d)", re.I), r"License \1"),
    ("gpl", re.compile(r"\b(GPL[ -]?v?\d(?:\.\d)?)\+", re.I), r"\1 or later"),
]
# Tagged lines name licences themselves; this begins their identifiers.
_TAG = "spdx="
_NAME = r"[\w+-]+(?:\.[\w+-]+)*"
_SPDX = re.compile(rf"\bSPDX-License-Identifier:[ \t(]*({_NAME}(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{_NAME})*)", re.I)
_OTHER = re.compile(r"[\W_]+")


def normalise(sentence: str) -> str:
    """Lower-case letters and digits, with one space for whatever lies between."""
    return _OTHER.sub(" ", sentence.lower()).strip()


def _tagged(match: re.Match) -> str:
    """A paragraph for each licence of an SPDX expression, old GNU names in their present form."""
    found = []
    for name in re.split(r"[ \t()]+(?:AND|OR)[ \t()]+", match[1], flags=re.I):
        name = name.split()[0].rstrip(")")  # without an exception that follows WITH
        if old := re.fullmatch(r"([AL]?GPL-\d\.\d)(\+?)", name):
            name = old[1] + ("-or-later" if old[2] else "-only")
        found.append(f"\n\n{_TAG}{name}\n\n")
    return "".join(found)


def read_alike(text: str) -> str:
    """The text with wordings that mean the same written the same."""
    lower = text.lower()
    if "spdx" in lower:
        text = _SPDX.sub(_tagged, text)
    for word, pattern, same in _SAME:
        if word in lower:
            text = pattern.sub(same, text)
    return text


def _cut(text: str) -> Iterator[str]:
    start = 0
    for end in _END.finditer(text):
        yield text[start:end.start()]
        start = end.end()
    yield text[start:]


def sentences_and_rules(texts: list[tuple[str, str]]) -> tuple[dict[str, str], list[tuple[str, list[str]]]]:
    """Known sentences (identifier, normalised text) and rules of licence texts.

    The texts are cut as documents are, so each rule matches its own text. Rules
    of more sentences come first.
    """
    names, rules, count = {}, [], Counter()
    for licence, text in texts:
        wanted = []
        for sentence in filter(None, map(normalise, _cut(read_alike(text)))):
            if sentence not in names:
                count[licence] += 1
                names[sentence] = f"{licence.lower()}-{count[licence]}"
            wanted.append(names[sentence])
        if (licence, wanted) not in rules:
            rules.append((licence, wanted))
    return ({name: sentence for sentence, name in names.items()},
            sorted(rules, key=lambda rule: -len(rule[1])))


SENTENCES, RULES = sentences_and_rules(TEXTS)


def prepare(known: dict[str, str]) -> tuple[dict[str, int], set[str]]:
    """What makes the search quick.

    The length of the longest known sentence that begins with each word, and
    words of which every known sentence holds one.
    """
    longest, common = {}, Counter(word for sentence in known for word in set(sentence.split()))
    for sentence in known:
        word = sentence.split(" ", 1)[0]
        longest[word] = max(longest.get(word, 0), len(sentence))
    return longest, {max(sentence.split(), key=lambda word: (len(word) > 5, common[word], word))
                     for sentence in known}


def find_sentences(text: str, known: dict[str, str],
                   prepared: tuple[dict[str, int], set[str]] | None = None) -> list[tuple[str, int]]:
    """Identifier and sentence number of each known sentence.

    A sentence may be broken over lines and have other lines around it, such as
    a title or a copyright line without a full stop. So what is not known as a
    whole is searched for known runs of lines, the longest at each line.
    ``prepared`` is ``prepare(known)``, for callers with many texts.
    """
    first, clues = prepared or prepare(known)
    text = read_alike(text)
    lower = text.lower()
    if _TAG not in text and not any(clue in lower for clue in clues):
        return []
    found, number = [], 0
    for sentence in _cut(text):
        number += 1
        if sentence.startswith(_TAG):
            found.append((sentence, number))
        elif name := known.get(normalise(sentence)):
            found.append((name, number))
        elif "\n" in sentence:
            lines = [line for line in map(normalise, sentence.split("\n")) if line]
            at = 0
            while at < len(lines):
                longest = first.get(lines[at].split(" ", 1)[0], 0)
                name, joined, end, after = None, lines[at], at + 1, at + 1
                while len(joined) <= longest:
                    if joined in known:
                        name, after = known[joined], end
                    if end == len(lines):
                        break
                    joined, end = f"{joined} {lines[end]}", end + 1
                if name:
                    found.append((name, number))
                at, number = after, number + 1
    return found


def match_rules(found: list[tuple[str, int]], rules: list[tuple[str, list[str]]]) -> list[str]:
    """Licences of the rules that match, in the text's order, each once."""
    names, taken = [name for name, _ in found], [False] * len(found)
    licences = [(number, name[len(_TAG):]) for name, number in found if name.startswith(_TAG)]
    for licence, wanted in rules:
        if wanted[0] not in names:
            continue
        for at in range(len(names) - len(wanted) + 1):
            if names[at:at + len(wanted)] == wanted and not any(taken[at:at + len(wanted)]):
                taken[at:at + len(wanted)] = [True] * len(wanted)
                licences.append((found[at][1], licence))
    return list(dict.fromkeys(licence for _, licence in sorted(licences)))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  sentences: dict[str, str] | None = None,
                  rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """One row per document: ``(id, licences, sentences)``, both arrays of strings.

    ``licences`` are those whose rules match, in the text's order; ``sentences``
    the identifiers of all known sentences found. Both are empty for a text
    without any, null and empty texts included. Repeated rows give equal rows.
    """
    texts = sentences or SENTENCES
    rules = rules or RULES
    schema = docs.select(id_col).schema.add(
        "licences", T.ArrayType(T.StringType())).add("sentences", T.ArrayType(T.StringType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {text: name for name, text in texts.items()}
        prepared = prepare(known)
        for batch in batches:
            found = [find_sentences(text.as_py() or "", known, prepared) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0),
                 pa.array([match_rules(x, rules) if x else [] for x in found], pa.list_(pa.string())),
                 pa.array([[name for name, _ in x] for x in found], pa.list_(pa.string()))],
                names=schema.names)

    return docs.select(id_col, text_col).mapInArrow(run, schema)
