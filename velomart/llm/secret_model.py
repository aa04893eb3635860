"""A character-level convolutional network that tells credentials from other odd strings.

It reads a candidate with the text around it. It is trained when first needed on findings
composed by rule, secrets of many shapes and harmless look-alikes, and its scores are then
calibrated on further ones. The threshold is the highest that still finds a given share of
the secrets.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

from velomart.llm.nn import Adam, sigmoid, started

#: Runs of characters that the network judges.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Characters read before, inside and after a candidate. A longer one is read in several views.
BEFORE, INSIDE, AFTER = 28, 60, 8
WIDTH, LETTERS, FILTERS, REACH = BEFORE + INSIDE + AFTER, 8, 24, 5
EXAMPLES, EPOCHS = 12000, 6
#: Share of secrets that must stay above the threshold.
RECALL = 0.98

#: Made-up lead-ins, name parts and shapes that training findings are composed of.
LEADS = (
    "password: ", "token = ", "api_key=", "Authorization: Bearer ", "secret: '", "export KEY=", '"access_key": "', "client_secret=", "auth: ", "private key ", "credential ",
    "passphrase ", "AccountKey=", "aws_secret_access_key = ", "-----BEGIN PRIVATE KEY-----\n",
)
SECRET_STARTS = ("", "", "", "ghp_", "gho_", "sk_live_", "pk_live_", "xoxb-", "glpat-", "AKIA", "AIza", "eyJ", "SG.", "npm_", "hf_")
PLAIN_LEADS = ("see ", "id ", "order ", "file ", "commit ", "version ", "call ", "the ", "image ", "at ", "page ", "ref=", "")
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
MIXED = LOWER + UPPER + DIGITS


def _pick(rng: np.random.Generator, letters: str, n: int) -> str:
    return "".join(rng.choice(list(letters), n))


def _word(rng: np.random.Generator) -> str:
    return "".join(rng.choice(["a", "e", "i", "o", "u", "er", "an", "th", "in", "st", "sch", "tion", "ment", "ra", "le", "do", "ci", "que", "gh", "ble"], rng.integers(1, 4)))


def _secret(rng: np.random.Generator) -> tuple[str, str]:
    letters = (MIXED, "abcdef0123456789", UPPER + DIGITS, MIXED + "+/")[rng.choice(4, p=[0.5, 0.15, 0.15, 0.2])]
    start = rng.choice(SECRET_STARTS)
    # Only a telling start or a mix of all letters marks a secret that nothing announces.
    lead = "" if start and len(letters) >= 40 and rng.random() < 0.5 else rng.choice(LEADS)
    if rng.random() < 0.2:
        lead = "_".join(_word(rng).upper() for _ in range(rng.integers(1, 3))) + str(rng.choice(["_KEY=", "_SECRET_KEY=", "_ACCESS_KEY=", "_PASS=", "_AUTH="]))
    return lead, start + _pick(rng, letters, rng.integers(16, 50) if rng.random() < 0.85 else rng.integers(50, 300))


def _harmless(rng: np.random.Generator) -> tuple[str, str]:
    word, number = lambda: _word(rng), lambda most: str(rng.integers(0, most))
    site = lambda: f"{rng.choice(['see ', 'at ', '', '<a href=', 'src='])}https://{word()}.{rng.choice(['com', 'org', 'net', 'io'])}"
    hexadecimal = lambda n: _pick(rng, "0123456789abcdef", n)
    lead = rng.choice(PLAIN_LEADS)
    return (
        lambda: (lead, rng.choice(["-", "_"]).join(word() for _ in range(rng.integers(4, 9))) + rng.choice(["", "-" + number(999)])),
        lambda: (lead, "_".join([number(2030), *(word() for _ in range(4)), "v2"])),
        lambda: (lead, "/".join(word() for _ in range(6)) + "/" + number(9999)),
        lambda: (lead, rng.choice([str.lower, str.upper, str.capitalize])("".join(word() for _ in range(rng.integers(4, 9))))),
        lambda: (lead, "".join(word().capitalize() for _ in range(rng.integers(3, 7)))),
        lambda: (lead, _pick(rng, DIGITS, rng.integers(16, 24))),
        lambda: (lead, "-".join(_pick(rng, DIGITS, 4) for _ in range(5))),
        lambda: (lead, f"{rng.integers(2000, 2030)}-{rng.integers(10, 12)}-{rng.integers(10, 28)}T{rng.integers(10, 23)}{rng.integers(10, 59)}Z_log"),
        lambda: (lead, _pick(rng, "abcdefgh=-_", 1) * int(rng.integers(16, 70))),
        lambda: (rng.choice([*PLAIN_LEADS, "uuid: ", "request ", "session ", 'id="']), "-".join(hexadecimal(n) for n in (8, 4, 4, 4, 12))),
        lambda: (rng.choice(["commit ", "sha1 ", "checksum ", "fingerprint "]), hexadecimal(40).upper()),
        lambda: (site() + rng.choice(["/", "/watch?v=", "/?id="]), _pick(rng, MIXED + "-_", rng.integers(16, 44))),
        lambda: (site(), "/" + word() + "/" + _pick(rng, MIXED, rng.integers(8, 36))),
        lambda: (f"data:{rng.choice(['image', 'font'])}/{rng.choice(['png', 'jpeg', 'gif', 'woff2', 'webp'])};base64,", _pick(rng, MIXED + "+/", rng.integers(20, 400))),
        lambda: ('integrity="', f"sha{rng.choice(['256', '384', '512'])}-" + _pick(rng, MIXED + "+/", 64)),
    )[rng.integers(15)]()


def compose(rng: np.random.Generator) -> tuple[str, int, int, int]:
    """A made-up text, where its candidate starts and ends, and whether that is a secret."""
    secret = int(rng.random() < 0.5)
    lead, body = (_secret if secret else _harmless)(rng)
    ahead = " ".join(_word(rng) for _ in range(rng.integers(0, 8))) + " " + lead
    text = ahead + body + rng.choice([" ", ".", '"', "'", "\n"]) + " ".join(_word(rng) for _ in range(3))
    # A run may take in part of what stands before it, such as the name of a variable.
    found = next((m for m in CANDIDATE.finditer(text) if m.end() > len(ahead)), None)
    return (text, *found.span(), secret) if found else compose(rng)


def views(text: str, start: int, end: int) -> list[np.ndarray]:
    """The character codes of each view of a candidate: 128 stands for non-ASCII, 0 for nothing.

    Each has the text before the whole candidate, which tells a long key from image data.
    Characters inside the candidate are raised by 129, so that the network sees where it stands.
    """
    out = []
    for at in range(start, end, INSIDE):
        upto = min(at + INSIDE, end)
        parts = (text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0"), text[at:upto], text[upto : upto + AFTER])
        codes = np.minimum(np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4"), 128)
        codes[BEFORE : BEFORE + upto - at] += 129
        out.append(np.pad(codes, (0, WIDTH - len(codes))))
    return out


class SecretModel:
    def __init__(self, seed: int = 0) -> None:
        self.rng = np.random.default_rng(seed)
        self.w = started(self.rng, letters=(258, LETTERS), filters=(REACH * LETTERS, FILTERS), out=(2 * FILTERS,)) | {"shift": np.zeros(FILTERS, np.float32), "least": np.zeros(1, np.float32)}
        self.w["letters"] *= 16
        self.slope, self.offset, self.threshold = 1.0, 0.0, 0.5

    def _forward(self, x: np.ndarray) -> tuple:
        w, steps = self.w, WIDTH - REACH + 1
        letters = w["letters"][x]
        spans = np.concatenate([letters[:, i : i + steps] for i in range(REACH)], axis=2)
        found = np.maximum(0, spans @ w["filters"] + w["shift"])
        top = found.argmax(axis=1)
        pooled = np.hstack([np.take_along_axis(found, top[:, None], 1)[:, 0], found.mean(axis=1)])
        return pooled @ w["out"] + w["least"], pooled, spans, found, top

    def _learn(self, adam: Adam, x: np.ndarray, labels: np.ndarray) -> None:
        logit, pooled, spans, found, top = self._forward(x)
        d = ((sigmoid(logit) - labels) / len(x)).astype(np.float32)
        d_pooled = d[:, None] * self.w["out"]
        d_found = np.repeat(d_pooled[:, None, FILTERS:] / found.shape[1], found.shape[1], axis=1)
        rows, filters = np.ogrid[: len(x), :FILTERS]
        d_found[rows, top, filters] += d_pooled[:, :FILTERS]
        d_found *= found > 0
        d_spans = d_found @ self.w["filters"].T
        d_letters = np.zeros((*x.shape, LETTERS), np.float32)
        for i in range(REACH):
            d_letters[:, i : i + found.shape[1]] += d_spans[:, :, i * LETTERS : (i + 1) * LETTERS]
        table = np.zeros_like(self.w["letters"])
        np.add.at(table, x, d_letters)
        flat = spans.reshape(-1, REACH * LETTERS), d_found.reshape(-1, FILTERS)
        adam.update({"out": pooled.T @ d, "least": d.sum(keepdims=True), "filters": flat[0].T @ flat[1], "shift": flat[1].sum(axis=0), "letters": table})

    def train(self, examples: int = EXAMPLES, epochs: int = EPOCHS) -> SecretModel:
        made = [compose(self.rng) for _ in range(examples)]
        x, y = np.stack([self.rng.choice(views(t, a, b)) for t, a, b, _ in made]), np.array([s for *_, s in made], np.float32)
        fitted = examples * 3 // 4
        adam = Adam(self.w, 0.005)
        for _ in range(epochs):
            order = self.rng.permutation(fitted)
            for lot in range(0, fitted, 64):
                self._learn(adam, x[order[lot : lot + 64]], y[order[lot : lot + 64]])
        self._calibrate(self._forward(x[fitted:])[0], y[fitted:])
        return self

    def _calibrate(self, logit: np.ndarray, labels: np.ndarray) -> None:
        """Fit slope and offset of the scores to unseen findings, then choose the threshold."""
        scale = {"slope": np.ones(1), "offset": np.zeros(1)}
        adam = Adam(scale, 0.02)
        for _ in range(300):
            d = (sigmoid(scale["slope"] * logit + scale["offset"]) - labels) / len(labels)
            adam.update({"slope": (d * logit).sum(keepdims=True), "offset": d.sum(keepdims=True)})
        self.slope, self.offset = float(scale["slope"][0]), float(scale["offset"][0])
        scores = np.sort(sigmoid(self.slope * logit + self.offset)[labels == 1])
        self.threshold = float(scores[int((1 - RECALL) * len(scores))])

    def scores(self, found: list[tuple[str, int, int]]) -> np.ndarray:
        """The calibrated chance that each candidate (text, start, end) is a secret."""
        if not found:
            return np.zeros(0)
        parts = [views(*f) for f in found]
        x, sizes = np.stack([v for p in parts for v in p]), np.array([len(p) for p in parts])
        logit = np.concatenate([self._forward(x[i : i + 512])[0] for i in range(0, len(x), 512)])
        return sigmoid(self.slope * np.maximum.reduceat(logit, np.cumsum(sizes) - sizes) + self.offset)


@lru_cache(maxsize=1)
def trained() -> SecretModel:
    """The network, trained once in the life of a process."""
    return SecretModel().train()
