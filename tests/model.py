"""A plain-Python model of the mail rules, used to check the Spark jobs on
small tables.  It is written for clarity, message by message, and shares no
code with the library.

Python's ``re`` differs from Java's: ``.`` and ``\\s`` are spelled out so
that ``.`` excludes LF, CR, U+0085, U+2028, U+2029 and white space is ASCII.
"""

from __future__ import annotations

import collections
import re

import pyarrow.parquet as pq

DOT = "[^\n\r\x85\u2028\u2029]"
WS = "[ \t\n\x0b\f\r]"
ADDRESS = re.compile(r"<?[A-Za-z0-9_.-]+@[A-Za-z0-9_.-]+\.[A-Za-z]{2,5}>?,?")
MARKER = re.compile(WS + "X-ZLID: " + DOT + "*" + WS + "*")
SEPARATOR = re.compile(r"[^A-Za-z{|}?]+")
QUOTED = re.compile(
    WS + "*" + DOT + "*--" + DOT + "*Original Message" + DOT + "*--" + DOT + "*" + WS + "*"
    + "|" + WS + "*(?:From:|To:|Cc:|Bcc:|Sent:|Subject:)" + DOT + "*")
WORD = re.compile(DOT + "?[A-Za-z{|}?]+" + DOT + "?")
HYPHENATED = re.compile(DOT + "?[A-Za-z]+(?:-[A-Za-z]+)*" + DOT + "?")
WS_RUN = re.compile(WS + "+")
FIELDS = (("to", "To: ", 1.0), ("cc", "CC: ", 0.5))


def read(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def decode(content: bytes) -> str:
    s = content.decode("utf-8", "replace")
    if s.startswith("\ufeff"):
        s = s[1:]
    return re.sub("\r\n?", "\n", s)


def normalise(raw):
    return re.sub("\r\n?", "\n", raw or "")


def mailbox(path):
    return path.split("/", 1)[0] if "/" in path else ""


def hidden(path):
    return any(seg.startswith(("_", ".")) for seg in path.split("/"))


def eligible(path, length, any_case=False):
    p = path.lower() if any_case else path
    return p.endswith((".txt", ".eml")) and 0 < length <= 100000 and not hidden(path)


def newest_per_path(files):
    best = {}
    for f in files:
        key = (f["modified"], f["file_id"])
        if f["path"] not in best or key > (best[f["path"]]["modified"], best[f["path"]]["file_id"]):
            best[f["path"]] = f
    return best


def messages(files):
    out = []
    for f in newest_per_path(files).values():
        if eligible(f["path"], f["length"]):
            out.append({"msg_id": f["file_id"], "mailbox": mailbox(f["path"]), "path": f["path"],
                        "modified": f["modified"], "text": decode(f["content"])})
    return sorted(out, key=lambda m: m["msg_id"])


def entries(text, prefix):
    for line in text.split("\n"):
        if line.startswith(prefix):
            return [(i, p) for i, p in enumerate(line.replace(prefix, "").split(", ")) if p != ""]
    return []


def all_entries(text):
    for field, prefix, weight in FIELDS:
        for pos, entry in entries(text, prefix):
            yield field, pos, entry, ADDRESS.fullmatch(entry) is not None, weight


def recipients(text):
    return [(f, pos, e.replace(",", ""), w) for f, pos, e, ok, w in all_entries(text) if ok]


def body(text):
    m = MARKER.search(text)
    return text[m.end():] if m else text


def tokens(b):
    if b == "":
        return [""]
    pieces = SEPARATOR.split(b)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def stripped(text):
    return QUOTED.sub("", body(text))


def word_count(text, rule=WORD):
    return sum(1 for p in WS_RUN.split(text) if rule.fullmatch(p))


def ratio(a, b):
    return a / b if b else None


def sender(text):
    for line in text.split("\n"):
        if line.startswith("From: "):
            rest = line[len("From: "):]
            m = re.search(r"<([^>]*)>", rest)
            s = m.group(1) if m else rest.strip(" \t\n\x0b\f\r")
            return s or None
    return None


def top(scores: dict, k, key_name="address", value_name="score", position="position"):
    ordered = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:k]
    return [(i + 1, a, s) for i, (a, s) in enumerate(ordered)]


def recipient_scores(msgs):
    score = collections.defaultdict(float)
    msgs_of = collections.defaultdict(set)
    for m in msgs:
        for _, _, a, w in recipients(m["text"]):
            score[a] += w
            msgs_of[a].add(m["msg_id"])
    return score, msgs_of


def message_word_length(m):
    toks = tokens(body(m["text"]))
    n_chars = sum(len(t) for t in toks)
    return n_chars, len(toks), ratio(n_chars, len(toks))
