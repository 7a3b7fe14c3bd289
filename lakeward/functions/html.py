"""A small, forgiving HTML reader for pulling fields and links out of stored pages.

It builds an element tree with the standard ``html.parser`` (entities decoded, script and
style bodies kept as raw text) and repairs common breakage the way browsers do: void
elements never take children, an open ``<p>`` closes when a block element starts, ``<li>``,
``<dt>``/``<dd>``, ``<option>`` and table cells close their open siblings, and an end tag
without a matching open element is ignored.

Selectors are a deliberately small subset of CSS: steps of ``tag``, ``#id``, ``.class``
(one token of the class list), ``[attr]``, ``[attr=value]`` and ``[attr*=value]``, joined
by white space (descendant) or ``>`` (child).
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# elements that never have content
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# start tags that implicitly close an open <p>
CLOSES_P = frozenset(
    "address article aside blockquote details dialog dir div dl fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split()
)
# start tag -> open elements it closes, and the elements that bound the search
_SIBLING_CLOSE = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist", "optgroup"}),
    "tr": ({"tr", "td", "th"}, {"table", "thead", "tbody", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def own_texts(self):
        """Text nodes that are direct children, in order."""
        return [c for c in self.children if isinstance(c, str)]

    def iter(self):
        """This element and every descendant element, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            kids = [c for c in node.children if isinstance(c, Element)]
            stack.extend(reversed(kids))


class _TextBreak:
    """Marks a comment between two runs of text, which stay separate text nodes."""


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]

    def _close_to(self, index):
        del self.stack[index:]

    def _open_index(self, names, bounds):
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in names:
                return i
            if tag in bounds:
                return None
        return None

    def _start(self, tag, attrs, self_closing):
        if tag in CLOSES_P:
            i = self._open_index({"p"}, {"button", "table", "td", "th"})
            if i is not None:
                self._close_to(i)
        if tag in _SIBLING_CLOSE:
            names, bounds = _SIBLING_CLOSE[tag]
            i = self._open_index(names, bounds)
            if i is not None:
                self._close_to(i)
        amap = {}
        for name, value in attrs:
            if name not in amap:
                amap[name] = "" if value is None else value
        parent = self.stack[-1]
        node = Element(tag, amap, parent)
        parent.children.append(node)
        if not self_closing and tag not in VOID_ELEMENTS:
            self.stack.append(node)

    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs, False)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs, True)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_to(i)
                return

    def handle_data(self, data):
        kids = self.stack[-1].children
        if kids and isinstance(kids[-1], str):
            kids[-1] += data
        else:
            kids.append(data)

    def parse_marked_section(self, i, report=1):
        """Marked sections of unknown kinds are skipped like comments."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            end = self.rawdata.find(">", i)
            return end + 1 if end >= 0 else -1

    def handle_comment(self, data):
        self.stack[-1].children.append(_TextBreak())

    def close(self):
        super().close()
        for node in self.root.iter():
            node.children = [c for c in node.children if not isinstance(c, _TextBreak)]


def parse_html(html: str | None) -> Element:
    """Element tree of a page; broken markup never raises."""
    builder = _TreeBuilder()
    if html:
        try:
            builder.feed(html)
            builder.close()
        except Exception:
            pass
    return builder.root


_STEP = re.compile(r"([A-Za-z][A-Za-z0-9-]*|\*)?((?:[#.][\w-]+|\[[^\]]+\])*)$")
_PART = re.compile(r"[#.][\w-]+|\[[^\]]+\]")
_ATTR = re.compile(r"\[\s*([\w:-]+)\s*(?:(\*?=)\s*[\"']?(.*?)[\"']?\s*)?\]$")


def _compile_step(text):
    m = _STEP.match(text)
    if not m:
        raise ValueError(f"unsupported selector step {text!r}")
    tag = m.group(1)
    tests = []
    if tag and tag != "*":
        t = tag.lower()
        tests.append(lambda e, t=t: e.tag == t)
    for part in _PART.findall(m.group(2) or ""):
        if part[0] == "#":
            v = part[1:]
            tests.append(lambda e, v=v: e.attrs.get("id") == v)
        elif part[0] == ".":
            v = part[1:]
            tests.append(lambda e, v=v: v in e.classes())
        else:
            a = _ATTR.match(part)
            if not a:
                raise ValueError(f"unsupported attribute test {part!r}")
            name, op, val = a.group(1).lower(), a.group(2), a.group(3)
            if op is None:
                tests.append(lambda e, n=name: n in e.attrs)
            elif op == "=":
                tests.append(lambda e, n=name, v=val: e.attrs.get(n) == v)
            else:
                tests.append(lambda e, n=name, v=val: n in e.attrs and v in e.attrs[n])
    return lambda e: all(test(e) for test in tests)


def compile_selector(selector: str):
    """Compile a selector into a list of ``(combinator, test)`` steps."""
    tokens = selector.replace(">", " > ").split()
    steps, combinator = [], " "
    for tok in tokens:
        if tok == ">":
            combinator = ">"
            continue
        steps.append((combinator, _compile_step(tok)))
        combinator = " "
    if not steps:
        raise ValueError("empty selector")
    return steps


def _matches(element, steps, i):
    combinator, test = steps[i]
    if not test(element):
        return False
    if i == 0:
        return True
    parent = element.parent
    if combinator == ">":
        return parent is not None and parent.tag != "#document" and _matches(parent, steps, i - 1)
    while parent is not None and parent.tag != "#document":
        if _matches(parent, steps, i - 1):
            return True
        parent = parent.parent
    return False


def select(root: Element, selector) -> list:
    """Elements matching ``selector`` (text or compiled), in document order."""
    steps = compile_selector(selector) if isinstance(selector, str) else selector
    last = len(steps) - 1
    return [e for e in root.iter() if e.tag != "#document" and _matches(e, steps, last)]


def first_own_text(elements):
    """The first direct text child across ``elements`` in order, or None."""
    for e in elements:
        texts = e.own_texts()
        if texts:
            return texts[0]
    return None


def first_attr(elements, name):
    """The first value of attribute ``name`` across ``elements`` in order, or None."""
    for e in elements:
        if name in e.attrs:
            return e.attrs[name]
    return None
