"""Field texts from fetched search and detail pages.

This is the only per-row Python in the package.  It runs inside
``mapInArrow`` tasks (see ``lotscope.operators.extract``), one Arrow batch of
pages at a time, and uses the standard library's HTML tokenizer to build a
small element tree per page.  Entities are decoded, void tags (``img``,
``br``...) never hold children, and a stray end tag closes the nearest open
element of the same name or is ignored.

Selectors are the fixed ones the site's markup needs: tag plus class
(``div.vehicle-card``), a descendant chain (``div.dealer-name strong``), and
"next sibling ``dd`` of a ``dt``".  A selector returns the first match in
document order.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "classes")

    def __init__(self, tag: str, attrs: dict[str, str | None], parent: Element | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Element | str] = []
        self.parent = parent
        self.classes = frozenset((attrs.get("class") or "").split())

    def text(self) -> str:
        """All descendant text, stripped of white space at both ends."""
        parts: list[str] = []
        stack: list[Element | str] = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts).strip()

    def iter(self):
        """Descendant elements in document order (not including self)."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Element):
                    yield child
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def is_a(self, tag: str, cls: str | None = None) -> bool:
        return self.tag == tag and (cls is None or cls in self.classes)

    def has_ancestor(self, tag: str, cls: str | None = None, stop: Element | None = None):
        node = self.parent
        while node is not None and node is not stop:
            if node.is_a(tag, cls):
                return node
            node = node.parent
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.current = self.root

    def handle_starttag(self, tag, attrs):
        node = Element(tag, dict(attrs), self.current)
        self.current.children.append(node)
        if tag not in VOID_TAGS:
            self.current = node

    def handle_startendtag(self, tag, attrs):
        self.current.children.append(Element(tag, dict(attrs), self.current))

    def handle_endtag(self, tag):
        node = self.current
        while node is not None and node.tag != tag:
            node = node.parent
        if node is not None and node is not self.root:
            self.current = node.parent

    def handle_data(self, data):
        self.current.children.append(data)


def parse_html(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _first(scope: Element, tag: str, cls: str | None = None) -> Element | None:
    for node in scope.iter():
        if node.is_a(tag, cls):
            return node
    return None


def _first_text(scope: Element, tag: str, cls: str | None = None) -> str | None:
    node = _first(scope, tag, cls)
    return None if node is None else node.text()


def _first_within(scope: Element, tag: str, ancestors: list[tuple[str, str]]) -> Element | None:
    """First ``tag`` below a chain of ancestors (outermost first)."""
    for node in scope.iter():
        if not node.is_a(tag):
            continue
        inner = node
        matched = True
        for anc_tag, anc_cls in reversed(ancestors):
            inner = inner.has_ancestor(anc_tag, anc_cls)
            if inner is None:
                matched = False
                break
        if matched:
            return node
    return None


CARD_FIELDS = (
    "listing_id", "title", "dealer", "location", "price_text", "msrp_text", "url", "image_url"
)


def _card_record(card: Element, listing_id: str, site_root: str) -> tuple:
    """Fields of one card from a single walk over its subtree."""
    title = dealer = location = price = msrp = image = link = None
    for node in card.iter():
        tag = node.tag
        if tag == "h2":
            if title is None and "title" in node.classes:
                title = node
        elif tag == "strong":
            if dealer is None and node.has_ancestor("div", "dealer-name"):
                dealer = node
        elif tag == "div":
            if location is None and "miles-from" in node.classes:
                location = node
        elif tag == "span":
            if price is None and "primary-price" in node.classes:
                price = node
            if msrp is None and "secondary-price" in node.classes:
                msrp = node
        elif tag == "img":
            if image is None and "vehicle-image" in node.classes:
                image = node
        elif tag == "a":
            if link is None and "image-gallery-link" in node.classes:
                link = node
    href = None if link is None else link.attrs.get("href")
    return (
        listing_id,
        None if title is None else title.text(),
        None if dealer is None else dealer.text(),
        None if location is None else location.text(),
        None if price is None else price.text(),
        None if msrp is None else msrp.text(),
        None if href is None else site_root + href,
        None if image is None else image.attrs.get("src"),
    )


def card_fields(html: str | None, site_root: str) -> list[tuple]:
    """Advert cards of a search page: one tuple per kept card, in page order.

    A card is a ``div`` whose class list holds ``vehicle-card`` and whose
    ``data-listing-id`` is present and non-empty.  Fields follow
    ``CARD_FIELDS``.
    """
    if html is None or not html.strip():
        return []
    root = parse_html(html)
    cards = []
    for card in root.iter():
        if card.tag != "div" or "vehicle-card" not in card.classes:
            continue
        listing_id = card.attrs.get("data-listing-id")
        if listing_id:
            cards.append(_card_record(card, listing_id, site_root))
    return cards


def _labelled_value(root: Element, label: str) -> str | None:
    """Text of the ``dd`` after the last ``dt`` whose text reads ``label``."""
    value = None
    for node in root.iter():
        if not node.is_a("dt") or node.text().lower() != label:
            continue
        value = None
        siblings = node.parent.children if node.parent is not None else []
        after = False
        for sib in siblings:
            if sib is node:
                after = True
            elif after and isinstance(sib, Element) and sib.tag == "dd":
                value = sib.text()
                break
    return value


DETAIL_FIELDS = ("vin", "mileage_text", "days_text", "price_text", "is_active")


def detail_fields(html: str | None) -> tuple | None:
    """Field texts of a detail page, or None for a blank page (see ``DETAIL_FIELDS``)."""
    if html is None or not html.strip():
        return None
    root = parse_html(html)
    days = _first_within(
        root, "strong", [("div", "price-history-summary"), ("div", "listed-time")]
    )
    unlisted = False
    for node in root.iter():
        if node.is_a("spark-notification", "unlisted-notification") and "open" in node.attrs:
            unlisted = True
            break
    return (
        _labelled_value(root, "vin"),
        _labelled_value(root, "mileage"),
        None if days is None else days.text(),
        _first_text(root, "span", "primary-price"),
        not unlisted,
    )
