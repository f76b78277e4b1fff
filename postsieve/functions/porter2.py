"""English Snowball (Porter2) stemming of one lower-case word.

Follows the published rules of the Snowball English stemmer (Porter, "Snowball: A
language for stemming algorithms", 2001, and its current rule set). Only a-z and
y count as vowels; every other character, accented or not, is a non-vowel and is
kept. The function is a small per-word helper; jobs call it through an Arrow UDF.
"""

from __future__ import annotations

from functools import lru_cache

VOWELS = frozenset("aeiouy")
DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
VALID_LI = frozenset("cdeghkmnrt")

# Whole words with a fixed stem, checked before any rule.
EXCEPTIONS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    "sky": "sky",
    "news": "news",
    "howe": "howe",
    "atlas": "atlas",
    "cosmos": "cosmos",
    "bias": "bias",
    "andes": "andes",
}

# Words left as they are once step 1a has run.
AFTER_STEP_1A = frozenset(["inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed"])

# Word beginnings after which the first region starts.
R1_PREFIXES = ("gener", "commun", "arsen", "past", "univers", "later", "emerg", "organ")

# Step 2 suffixes in the first region and their replacements ("" means delete);
# "ogi" needs a preceding l and "li" a valid li-ending.
STEP_2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}

# Step 3 suffixes in the first region; "ative" must also be in the second region.
STEP_3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}

# Step 4 suffixes deleted in the second region; "ion" needs a preceding s or t.
STEP_4 = (
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ism", "ate", "iti", "ous", "ive", "ize", "ion",
)


def _is_vowel(ch: str) -> bool:
    return ch in VOWELS


def _longest_suffix(word: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        if word.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def _regions(word: str) -> tuple[int, int]:
    def after_vowel_consonant(start: int) -> int:
        i = start
        n = len(word)
        while i < n and not _is_vowel(word[i]):
            i += 1
        if i >= n:
            return n
        while i < n and _is_vowel(word[i]):
            i += 1
        if i >= n:
            return n
        return i + 1

    p1 = None
    for prefix in R1_PREFIXES:
        if word.startswith(prefix):
            p1 = len(prefix)
            break
    if p1 is None:
        p1 = after_vowel_consonant(0)
    p2 = after_vowel_consonant(p1)
    return p1, p2


def _ends_short_syllable(word: str) -> bool:
    n = len(word)
    if n >= 3:
        a, b, c = word[-3], word[-2], word[-1]
        if not _is_vowel(a) and _is_vowel(b) and not _is_vowel(c) and c not in "wxY":
            return True
    if n == 2:
        return _is_vowel(word[0]) and not _is_vowel(word[1])
    return False


def _has_vowel(s: str) -> bool:
    return any(_is_vowel(ch) for ch in s)


# Frequent words stay in the cache; names and typing errors without end must not fill a worker's memory.
@lru_cache(maxsize=1 << 17)
def stem(word: str) -> str:
    """Return the Porter2 stem of a lower-case word."""
    if word in EXCEPTIONS:
        return EXCEPTIONS[word]
    if len(word) < 3:
        return word

    # Prelude: drop a leading apostrophe, mark consonant y as Y.
    if word.startswith("'"):
        word = word[1:]
    chars = list(word)
    for i, ch in enumerate(chars):
        if ch == "y" and (i == 0 or _is_vowel(chars[i - 1])):
            chars[i] = "Y"
    w = "".join(chars)
    p1, p2 = _regions(w)

    # Step 1a.
    for s in ("'s'", "'s", "'"):
        if w.endswith(s):
            w = w[: -len(s)]
            break
    s = _longest_suffix(w, ("sses", "ied", "ies", "s", "us", "ss"))
    if s == "sses":
        w = w[:-2]
    elif s in ("ied", "ies"):
        w = w[:-3] + ("i" if len(w) - 3 > 1 else "ie")
    elif s == "s":
        if _has_vowel(w[:-2]):
            w = w[:-1]
    if w in AFTER_STEP_1A:
        return w.replace("Y", "y")

    # Step 1b.
    s = _longest_suffix(w, ("eed", "eedly", "ed", "edly", "ing", "ingly"))
    if s in ("eed", "eedly"):
        if len(w) - len(s) >= p1:
            w = w[: -len(s)] + "ee"
    elif s is not None:
        stem_part = w[: -len(s)]
        if _has_vowel(stem_part):
            w = stem_part
            if w.endswith(("at", "bl", "iz")):
                w += "e"
            elif w.endswith(DOUBLES):
                w = w[:-1]
            elif p1 >= len(w) and _ends_short_syllable(w):
                w += "e"

    # Step 1c.
    if len(w) > 2 and w[-1] in "yY" and not _is_vowel(w[-2]):
        w = w[:-1] + "i"

    # Step 2.
    s = _longest_suffix(w, STEP_2)
    if s is not None and len(w) - len(s) >= p1:
        before = w[: -len(s)]
        if s == "ogi":
            if before.endswith("l"):
                w = before + "og"
        elif s == "li":
            if before and before[-1] in VALID_LI:
                w = before
        else:
            w = before + STEP_2[s]

    # Step 3.
    s = _longest_suffix(w, STEP_3)
    if s is not None and len(w) - len(s) >= p1:
        if s == "ative":
            if len(w) - len(s) >= p2:
                w = w[: -len(s)]
        else:
            w = w[: -len(s)] + STEP_3[s]

    # Step 4.
    s = _longest_suffix(w, STEP_4)
    if s is not None and len(w) - len(s) >= p2:
        if s == "ion":
            if len(w) > 3 and w[-4] in "st":
                w = w[:-3]
        else:
            w = w[: -len(s)]

    # Step 5.
    if w.endswith("e"):
        start = len(w) - 1
        if start >= p2 or (start >= p1 and not _ends_short_syllable(w[:-1])):
            w = w[:-1]
    elif w.endswith("l"):
        if len(w) - 1 >= p2 and w[:-1].endswith("l"):
            w = w[:-1]

    return w.replace("Y", "y")
