"""Neighborhood cards in crawled directory pages.

A card is a container element (``div``) whose class attribute holds the token
``card-header`` (so ``card-header-alt`` is not one). Its name is the text of its first
``strong`` descendant, nested tags included, with character entities decoded and outer
whitespace stripped; a card without ``strong`` has no name (null). Tag and attribute
names are case-insensitive; text inside ``script``/``style`` and comments is not markup.
A card counts only once its container is closed, so a page cut short still yields the
cards that are complete.

Spark's ``xpath`` needs well-formed XML and fails on ordinary HTML, so cards are read
with the standard library's HTML tokenizer inside an Arrow-batched pandas UDF: one
small parse per page, returning ``array<string>`` (one entry per card, in document
order).
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CARD_TAG = "div"
CARD_CLASS = "card-header"
NAME_TAG = "strong"


class _CardReader(HTMLParser):
    def __init__(self, card_tag: str, card_class: str, name_tag: str):
        super().__init__(convert_charrefs=True)
        self.card_tag, self.card_class, self.name_tag = card_tag, card_class, name_tag
        self.depth = 0            # open card_tag elements
        self.open_cards = []      # [slot, depth, state, parts, strong_depth]
        self.slots: list = []     # one entry per card in start order; filled when complete
        self.done: list[bool] = []

    def handle_starttag(self, tag, attrs):
        if tag == self.card_tag:
            self.depth += 1
            classes = next((v for k, v in attrs if k == "class"), None) or ""
            if self.card_class in classes.split():
                self.slots.append(None)
                self.done.append(False)
                self.open_cards.append([len(self.slots) - 1, self.depth, "before", [], 0])
        elif tag == self.name_tag:
            # A card inside a card lies in both, so its name is offered to both.
            for card in self.open_cards:
                if card[2] == "before":
                    card[2], card[4] = "inside", 1
                elif card[2] == "inside":
                    card[4] += 1

    def handle_endtag(self, tag):
        if tag == self.name_tag:
            for card in self.open_cards:
                if card[2] == "inside":
                    card[4] -= 1
                    if card[4] == 0:
                        card[2] = "after"
        elif tag == self.card_tag and self.depth > 0:
            if self.open_cards and self.open_cards[-1][1] == self.depth:
                slot, _, state, parts, _ = self.open_cards.pop()
                self.slots[slot] = "".join(parts).strip() if state != "before" else None
                self.done[slot] = True
            self.depth -= 1

    def handle_data(self, data):
        for card in self.open_cards:
            if card[2] == "inside":
                card[3].append(data)

    def cards(self) -> list[str | None]:
        return [name for name, complete in zip(self.slots, self.done) if complete]


def read_cards(html: str | None, card_tag: str = CARD_TAG, card_class: str = CARD_CLASS,
               name_tag: str = NAME_TAG) -> list[str | None] | None:
    """The cards of one page (their names, null for a card without a name); null for null."""
    if html is None:
        return None
    reader = _CardReader(card_tag, card_class, name_tag)
    reader.feed(html)
    reader.close()
    return reader.cards()


@F.pandas_udf(T.ArrayType(T.StringType()))
def _cards_udf(pages: pd.Series) -> pd.Series:
    return pages.map(read_cards, na_action="ignore")


def page_cards(html: Column | str) -> Column:
    """``array<string>``: the names of the page's cards in document order (null entries
    for cards without a name); null for a null page."""
    return _cards_udf(F.col(html) if isinstance(html, str) else html)
