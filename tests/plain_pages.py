"""Pure-Python reference implementation of page text and term extraction, used to verify Spark results."""

import html
import re
import string
from collections import Counter
from html.entities import html5

from tercet.functions.terms import STOP_WORDS
from tests.support import run_sql

WHITESPACE = " \t\n\x0b\f\r"


def _find_tag_end(page, pos):
    while pos < len(page) and page[pos] != ">":
        pos += 1
        if page[pos - 1] == "=":
            while pos < len(page) and page[pos] in WHITESPACE:
                pos += 1
            if pos < len(page) and page[pos] in "\"'":
                pos = page.find(page[pos], pos + 1) + 1 or len(page)
    return pos + 1


def _find_markup_end(page, pos):
    """Return the end offset of the markup starting at ``pos``, or None if that ``<`` is literal text."""
    if page.startswith("<!--", pos):
        end = page.find("-->", pos + 4)
        return len(page) if end < 0 else end + 3
    if pos + 1 == len(page) or page[pos + 1] not in string.ascii_letters + "/!?":
        return None
    end = _find_tag_end(page, pos + 2)
    if opening_tag := re.compile(r"<(script|style)[\s/>]", re.I | re.A).match(
        page, pos
    ):
        closing_tag = re.compile(rf"</{opening_tag[1]}[\s/>]", re.I | re.A).search(
            page, end
        )
        return _find_tag_end(page, closing_tag.start()) if closing_tag else len(page)
    return end


def _decode(entity):
    return (
        html.unescape(entity[0])
        if "#" in entity[0]
        else html5.get(entity[0][1:], entity[0])
    )


def extract_text(page):
    text_chars, pos, page = [], 0, page or ""
    while pos < len(page):
        end = _find_markup_end(page, pos) if page[pos] == "<" else None
        if end is None:
            text_chars.append(page[pos])
        pos = end or pos + 1
    text = re.sub(
        r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z0-9]+);", _decode, "".join(text_chars)
    )
    return re.sub(f"[{WHITESPACE}]+", " ", text).strip(" ")


class ReferenceCrawl:
    """Expected texts, terms, examples, requests and vocabulary for the page tables in a directory."""

    def __init__(self, data_dir):
        def fetch_rows(statement):
            return run_sql(statement, data_dir).fetchall()

        self.texts = {
            page_id: extract_text(raw_html)
            for page_id, raw_html in fetch_rows("FROM web_pages")
        }
        self.tokens = {
            p: re.findall("[a-z0-9_]+", text.lower()) for p, text in self.texts.items()
        }
        self.terms = {
            p: [t for t in tokens if t not in STOP_WORDS]
            for p, tokens in self.tokens.items()
        }
        labels = fetch_rows(
            "SELECT webpage_id, tag FROM page_tags WHERE tag IS NOT NULL"
        )
        self.examples = Counter(label for label in labels if label[0] in self.texts)
        request_rows = fetch_rows("SELECT webpage_id FROM page_requests")
        self.requests = Counter(
            page_id for (page_id,) in request_rows if page_id in self.texts
        )
        labelled_docs = [
            self.terms[page_id] for page_id in {page_id for page_id, _ in self.examples}
        ]
        term_freq = Counter(term for terms in labelled_docs for term in terms)
        doc_freq = Counter(term for terms in labelled_docs for term in set(terms))
        top_terms = sorted(
            (t for t in term_freq if doc_freq[t] >= 5), key=lambda t: (-term_freq[t], t)
        )[:10_000]
        self.vocabulary = {
            t: (index, term_freq[t], doc_freq[t]) for index, t in enumerate(top_terms)
        }

    def bag(self, page_id):
        return Counter(term for term in self.terms[page_id] if term in self.vocabulary)
