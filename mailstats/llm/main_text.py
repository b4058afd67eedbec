"""The main text of web pages, found by a recurrent network.

A bidirectional LSTM reads the blocks of a page in order.  Each block is the
sum of learned vectors for the names around it and for its hashed words, so
what a block is also depends on the whole page before and after it: a list
between paragraphs of an article is text, the same list above it is a menu.

The network learns from page layouts that :func:`layouts` lays out at random
from the usual names of page parts, as real pages come without labels.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from mailstats.llm.page_blocks import NAME_SLOTS, WORD_SLOTS, Block, blocks, slot
from mailstats.llm.texts import per_text
from mailstats.session import ship_package

#: Sizes of a block's vector and of each direction's memory.
VECTOR, MEMORY, MEASURES = 24, 16, 3
LAYOUTS, EPOCHS, BATCH, RATE = 1000, 6, 40, 0.02
#: Blocks that a task labels at once.
BLOCKS_AT_ONCE = 1 << 15

#: Page parts that are not the article: elements, their class words, and
#: words that are common in them.
OTHER_PARTS = {
    "menu": ("nav ul div", "nav menu navbar navigation breadcrumb breadcrumbs tabs links", "home about contact next"),
    "header": ("header div", "header masthead top logo branding site", "login search sign in"),
    "footer": ("footer div", "footer bottom copyright legal colophon credits", "© copyright privacy terms rights"),
    "sidebar": ("aside div section", "sidebar side related widget recommended popular share social tags", "more share"),
    "notice": ("div section", "cookie cookies consent notice popup modal newsletter subscribe alert", "accept cookies"),
    "advert": ("div ins section", "ad ads advert advertisement sponsor sponsored promo banner", "advertisement buy now"),
    "form": ("form fieldset button select label", "form search login signup field", "submit email name send"),
    "comments": ("section div ol", "comments comment replies reply respond discussion thread", "reply says posted"),
}
ARTICLE = ("article main div section", "article content post entry story body main text page")
ARTICLE_PARTS = "p p p p p p h1 h2 h3 li blockquote pre td figcaption dd".split()
WRAPPERS = "wrapper container page site layout inner row column".split()


def layouts(n: int, seed: int = 7) -> list[tuple[list[Block], list[int]]]:
    """Made-up pages as blocks with labels, 1 for the article's."""
    rnd = np.random.default_rng(seed)
    pick = lambda words: str(rnd.choice(words.split() if isinstance(words, str) else words))
    chance = lambda p: rnd.random() < p

    def element(tags: str, classes: str, named: float = 0.8) -> frozenset:
        tag = pick(tags)
        plain = tag in {"div", "section", "ul", "ol", "ins"}
        names = {f"<{tag}"} | ({pick(classes)} if plain and named == 0.8 or chance(named) else set())
        return frozenset(slot(name) for name in names | ({pick(classes)} if chance(0.2) and len(names) > 1 else set()))

    def text(size: int, phrases: str = "") -> str:
        words = [f"w{rnd.integers(1 << 20)}" for _ in range(size)]
        return " ".join(words + ([pick(phrases)] if phrases and chance(0.5) else []))

    def other(around: frozenset) -> list[tuple[Block, int]]:
        tags, classes, phrases = OTHER_PARTS[pick(list(OTHER_PARTS))]
        around = around | element(tags, classes)
        found = []
        for _ in range(rnd.integers(1, 8)):
            inner = frozenset({slot(f"<{pick('li p div h3 span')}")}) if chance(0.7) else frozenset()
            size = int(rnd.integers(1, 6) if chance(0.6) else rnd.integers(5, 60))
            words = text(size, phrases)
            found.append((Block(words, around | inner | ({slot("<ul")} if chance(0.3) else set()),
                                len(words) if chance(0.5) else 0), 0))
        return found

    pages = []
    for _ in range(n):
        around = frozenset({slot("<html"), slot("<body")} if chance(0.95) else ())
        for _ in range(rnd.integers(0, 3)):
            around = around | {slot("<div"), slot(pick(WRAPPERS))}
        page = [b for _ in range(rnd.integers(0, 5)) for b in other(around)]
        if chance(0.97):
            inside = around | element(*ARTICLE, named=0.5)
            for k in range(rnd.integers(1, 25)):
                if k and chance(0.04):
                    page += other(inside)
                tag = "h1" if not k and chance(0.7) else pick(ARTICLE_PARTS)
                names = {slot(f"<{tag}")} | ({slot("<header")} if tag == "h1" and chance(0.2) else set())
                names |= {slot("<ul")} if tag == "li" else {slot("<table"), slot("<tr")} if tag == "td" else set()
                size = int(rnd.integers(1, 12) if tag[0] in "hlt" or chance(0.15) else rnd.integers(5, 150))
                words = text(size)
                page.append((Block(words, inside | names, len(words) // 5 if chance(0.1) else 0), 1))
        page += [b for _ in range(rnd.integers(0, 4)) for b in other(around)]
        if page:
            pages.append(([b for b, _ in page], [label for _, label in page]))
    return pages


def word_slots(text: str) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64).astype(np.int64) % WORD_SLOTS


def measures(block: Block, n_words: int) -> list[float]:
    return [math.log1p(n_words) / 4, block.linked / len(block.text), 1.0]


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class Labeller:
    """The network: block vectors, one LSTM in each direction, and a logistic
    output.  Sequences are arrays (position, page, value); ``mask`` is 0 past
    the end of a page and resets the memory there."""

    def __init__(self, seed: int = 1):
        rnd = np.random.default_rng(seed)
        inputs = VECTOR + MEASURES
        self.weights = {"vectors": rnd.normal(0, 0.3, (NAME_SLOTS + WORD_SLOTS, VECTOR)),
                        "out": rnd.normal(0, 0.2, 2 * MEMORY), "out_base": np.zeros(1)}
        for way in ("forward", "backward"):
            self.weights[way] = rnd.normal(0, 0.2, (inputs + MEMORY, 4 * MEMORY))
            self.weights[way + "_base"] = np.repeat([0.0, 1.0, 0.0, 0.0], MEMORY)
        self.seen = {name: np.full_like(w, 1e-6) for name, w in self.weights.items()}

    def steps(self, length: int, way: str) -> range:
        return range(length) if way == "forward" else range(length - 1, -1, -1)

    def read(self, x: np.ndarray, mask: np.ndarray, way: str, keep: bool) -> tuple[np.ndarray, list]:
        """The memory after each block; with ``keep``, also what learning needs."""
        into, own = self.weights[way][:x.shape[2]], self.weights[way][x.shape[2]:]
        given = x @ into + self.weights[way + "_base"]
        h = c = np.zeros((x.shape[1], MEMORY))
        out, kept = np.zeros((*x.shape[:2], MEMORY)), [None] * len(x)
        for t in self.steps(len(x), way):
            z = given[t] + h @ own
            gates, new = sigmoid(z[:, :3 * MEMORY]), np.tanh(z[:, 3 * MEMORY:])
            i, f, o = gates[:, :MEMORY], gates[:, MEMORY:2 * MEMORY], gates[:, 2 * MEMORY:]
            before, h_before = c, h
            c = (f * c + i * new) * mask[t]
            shown = np.tanh(c)
            h = out[t] = o * shown
            if keep:
                kept[t] = (i, f, o, new, before, h_before, shown)
        return out, kept

    def learn(self, bags: np.ndarray, numbers: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> None:
        """One step of gradient descent on a batch of pages."""
        slopes = {name: np.zeros_like(w) for name, w in self.weights.items()}
        x = np.concatenate([bags @ self.weights["vectors"].astype(np.float32), numbers], axis=2)
        read = {way: self.read(x, mask, way, True) for way in ("forward", "backward")}
        h = np.concatenate([out for out, _ in read.values()], axis=2)
        error = (sigmoid(h @ self.weights["out"] + self.weights["out_base"]) - labels) * mask[:, :, 0] / mask.sum()
        slopes["out"], slopes["out_base"] = np.einsum("tb,tbh->h", error, h), error.sum(keepdims=True)[0]
        dx = np.zeros_like(x)
        for k, (way, (_, kept)) in enumerate(read.items()):
            dh_out = error[:, :, None] * self.weights["out"][k * MEMORY:(k + 1) * MEMORY]
            dh = dc = np.zeros((x.shape[1], MEMORY))
            for t in reversed(self.steps(len(x), way)):
                i, f, o, new, before, h_before, shown = kept[t]
                dh = dh + dh_out[t]
                dc = (dc + dh * o * (1 - shown ** 2)) * mask[t]
                dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * shown * o * (1 - o),
                                     dc * i * (1 - new ** 2)], axis=1)
                slopes[way] += np.concatenate([x[t], h_before], axis=1).T @ dz
                slopes[way + "_base"] += dz.sum(axis=0)
                back = dz @ self.weights[way].T
                dx[t] += back[:, :x.shape[2]]
                dh, dc = back[:, x.shape[2]:], dc * f
        flat = dx[:, :, :VECTOR].reshape(-1, VECTOR).astype(np.float32)
        slopes["vectors"] = bags.reshape(len(flat), -1).T @ flat
        for name, slope in slopes.items():
            self.seen[name] = 0.95 * self.seen[name] + 0.05 * slope ** 2
            self.weights[name] -= RATE * slope / (np.sqrt(self.seen[name]) + 1e-4)

    def vectors(self, page: list[Block], known: dict) -> np.ndarray:
        """The input vectors of a page's blocks.  ``known`` keeps the part for
        the names around a block, which few distinct sets share."""
        rows = []
        for block in page:
            around = known.get(block.around)
            if around is None:
                if len(known) > 50_000:
                    known.clear()
                around = known[block.around] = self.weights["vectors"][list(block.around)].sum(axis=0)
            words = word_slots(block.text)
            rows.append(np.concatenate([around + self.weights["vectors"][NAME_SLOTS + words].mean(axis=0),
                                        measures(block, len(words))]))
        return np.array(rows)

    def label(self, pages: list[list[Block]], known: dict) -> list[np.ndarray]:
        """For each page, whether each block belongs to the article."""
        found = [np.zeros(0, bool)] * len(pages)
        order = sorted((k for k, page in enumerate(pages) if page), key=lambda k: len(pages[k]))
        while order:
            # The longest pages together, so little is spent on padding.
            length = len(pages[order[-1]])
            part = order[-max(1, BLOCKS_AT_ONCE // length):]
            del order[-len(part):]
            x, mask = np.zeros((length, len(part), VECTOR + MEASURES)), np.zeros((length, len(part), 1))
            for b, k in enumerate(part):
                x[:len(pages[k]), b], mask[:len(pages[k]), b] = self.vectors(pages[k], known), 1
            h = np.concatenate([self.read(x, mask, way, False)[0] for way in ("forward", "backward")], axis=2)
            is_text = h @ self.weights["out"] + self.weights["out_base"] > 0
            for b, k in enumerate(part):
                found[k] = is_text[:len(pages[k]), b]
        return found


def train(n: int = LAYOUTS, epochs: int = EPOCHS, seed: int = 7) -> Labeller:
    """A labeller fitted on ``n`` made-up layouts."""
    labeller, pages = Labeller(), layouts(n, seed)
    order = np.random.default_rng(seed)
    for _ in range(epochs):
        by_length = sorted(range(len(pages)), key=lambda k: (len(pages[k][0]) // 8, order.random()))
        batches = [by_length[at:at + BATCH] for at in range(0, len(by_length), BATCH)]
        for k in order.permutation(len(batches)):
            part = [pages[p] for p in batches[k]]
            shape = (max(len(page) for page, _ in part), len(part))
            bags, numbers = np.zeros((*shape, NAME_SLOTS + WORD_SLOTS), np.float32), np.zeros((*shape, MEASURES))
            mask, labels = np.zeros((*shape, 1)), np.zeros(shape)
            for b, (page, wanted) in enumerate(part):
                for t, block in enumerate(page):
                    words = word_slots(block.text)
                    bags[t, b, list(block.around)] = 1
                    np.add.at(bags[t, b], NAME_SLOTS + words, 1 / len(words))
                    numbers[t, b] = measures(block, len(words))
                mask[:len(page), b], labels[:len(page), b] = 1, wanted
            labeller.learn(bags, numbers, mask, labels)
    labeller.seen = {}
    return labeller


def main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url"),
              labeller: Labeller | None = None) -> DataFrame:
    """Per page: the columns of ``keep``, the article's ``text`` with two line
    ends between blocks, and its code points (``n_chars``).

    Null and empty pages, and pages without an article, have an empty text.
    Other columns are left out, so their names cannot clash."""
    ship_package(pages.sparkSession)
    shared = pages.sparkSession.sparkContext.broadcast(labeller or train())

    def start():
        network, known = shared.value, {}

        def work(texts):
            found = [blocks(text) for text in texts]
            for page, labels in zip(found, network.label(found, known)):
                text = "\n\n".join([b.text for b, is_text in zip(page, labels) if is_text])
                yield text, len(text)

        return work

    result = per_text(start, {"text": "string", "n_chars": "long"}, F.col(html_col))
    return pages.select(*keep, result.alias("_found")).select(*keep, "_found.*")
