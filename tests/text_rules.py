"""The scoring rules applied to one text at a time in plain Python, to compare the scorers with."""

from __future__ import annotations

import math
import string

from chatlens.operators.sentiment import (
    ALPHA,
    BOOSTER_DECAY,
    EXACT_DIGITS,
    BUT_AFTER,
    BUT_BEFORE,
    CAPS_BOOST,
    EXCLAMATION,
    MAX_EXCLAMATIONS,
    NEGATION,
    QUESTION_LARGE,
    QUESTION_SMALL,
)

WHITESPACE = " \t\n\x0b\x0c\r"


def tokens(text: str) -> list[str]:
    out = []
    for piece in _split(text):
        stripped = piece.strip(string.punctuation)
        token = stripped if len(stripped) >= 2 else piece
        if len(token) >= 2:
            out.append(token)
    return out


def _split(text: str) -> list[str]:
    pieces, cur = [], []
    for ch in text:
        if ch in WHITESPACE:
            if cur:
                pieces.append("".join(cur))
                cur = []
        else:
            cur.append(ch)
    if cur:
        pieces.append("".join(cur))
    return pieces


def _sign(x: float) -> float:
    return (x > 0) - (x < 0)


def score(text: str | None, valence: dict, boost: dict, negators: set) -> tuple | None:
    """(compound, negative, neutral, positive) of ``text``; None for None."""
    if text is None:
        return None
    toks = tokens(text)
    caps = [t == t.upper() and t != t.lower() for t in toks]
    caps_mode = 0 < sum(caps) < len(toks)
    lowered = [t.lower() for t in toks]
    but = lowered.index("but") if "but" in lowered else -1
    vals = []
    for i, w in enumerate(lowered):
        v = 0.0 if w in boost else valence.get(w, 0.0)
        if v != 0 and caps_mode and caps[i]:
            v += _sign(v) * CAPS_BOOST
        for d, decay in zip((1, 2, 3), BOOSTER_DECAY):
            if i - d < 0 or v == 0:
                continue
            prev = lowered[i - d]
            if prev in boost:
                v += _sign(v) * boost[prev] * decay
            elif prev in negators:
                v *= NEGATION
        if but >= 0:
            v = v * BUT_BEFORE if i < but else v * BUT_AFTER if i > but else v
        vals.append(v)
    bangs = min(text.count("!"), MAX_EXCLAMATIONS) * EXCLAMATION
    asks = text.count("?")
    p = bangs + (QUESTION_LARGE if asks > 3 else asks * QUESTION_SMALL if asks > 1 else 0.0)
    s = sum(vals)
    s += _sign(round(s, EXACT_DIGITS)) * p
    compound = s / math.sqrt(s * s + ALPHA) if vals else 0.0
    pos = sum(v + 1 for v in vals if v > 0)
    neg = sum(1 - v for v in vals if v < 0)
    neu = float(sum(1 for v in vals if v == 0))
    if round(pos, EXACT_DIGITS) > round(neg, EXACT_DIGITS):
        pos += p
    elif round(neg, EXACT_DIGITS) > round(pos, EXACT_DIGITS):
        neg += p
    total = pos + neg + neu
    if total == 0:
        return (compound, 0.0, 0.0, 0.0)
    return (compound, neg / total, neu / total, pos / total)
