"""Plain Python statements of what the corpus jobs return, one document at a time."""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

WORDS = re.compile("[^\x20\x09-\x0d]+")
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def luhn(digits):
    total = 0
    for k, digit in enumerate(map(int, reversed(digits))):
        total += digit if k % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def personal_data(text):
    spans, counts = [], Counter()
    for k, (kind, pattern) in enumerate(PATTERNS.items()):
        for match in pattern.finditer(text or ""):
            digits = re.sub("[^0-9]", "", match.group())
            if (
                kind == "email"
                or kind == "ip" and all(int(part) <= 255 for part in match.group().split("."))
                or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                or kind == "phone" and 9 <= len(digits) <= 15
            ):
                spans.append((match.start(), k, f"{kind}:{match.start()}:{match.end()}"))
                counts[kind] += 1
    return tuple(counts[kind] for kind in PATTERNS) + (sha256(",".join(x[2] for x in sorted(spans))),)


def quality(text):
    text = text or ""
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    windows = defaultdict(list)
    for k in range(len(words) - 4):
        windows[tuple(words[k : k + 5])].append(k)
    repeated = {k + j for places in windows.values() if len(places) > 1 for k in places for j in range(5)}
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def shingle_set(text, size):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


def near_groups(texts, size, percent):
    """Smallest id reachable over links, by comparing all pairs that share a shingle."""
    sets = {key: shingle_set(text, size) for key, text in texts.items()}
    having, group = defaultdict(list), {key: key for key in texts}
    for key, own in sets.items():
        for shingle in own:
            having[shingle].append(key)
    pairs = Counter((a, b) for keys in having.values() for a in keys for b in keys if a < b)

    def root(key):
        while group[key] != key:
            key = group[key]
        return key

    for (a, b), common in pairs.items():
        if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
            a, b = sorted((root(a), root(b)))
            group[b] = a
    return {key: (len(sets[key]), root(key)) for key in texts}


def exact_groups(texts):
    groups = defaultdict(list)
    for key, text in texts.items():
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(key)
    return {key: (min(keys), len(keys), key == min(keys), sha256(text)) for text, keys in groups.items() for key in keys}


def token_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)
    return [one.ids for one in encoded], lambda ids: tokenizer.decode(ids, skip_special_tokens=False)


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
