"""HTML tree building for fetched shop pages.

Spark has no HTML parser, so this is the one stage of the engine that runs
Python on the executors. The standard library tokenizer splits a page into
tags and text; the tree builder below applies the HTML5 "in body" tree
construction rules that real shop pages depend on: implied html/head/body,
void elements, implied ``</p>``, ``</li>`` and heading ends, reconstruction
of unclosed formatting elements, the adoption agency algorithm for misnested
formatting tags, raw-text elements such as ``<script>``, and end-of-file
handling for pages cut off mid-tag. Table, form and foreign-content modes are
not modelled; such elements are placed as ordinary elements.

The result of :func:`flatten` is one record per element in document order,
which Spark then queries with higher-order array functions.
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

MARKER = None

VOID = frozenset(
    "area base basefont bgsound br col embed frame hr img input keygen link meta param "
    "source track wbr".split()
)
SPECIAL = frozenset(
    "address applet area article aside base basefont bgsound blockquote body br button "
    "caption center col colgroup dd details dir div dl dt embed fieldset figcaption figure "
    "footer form frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img "
    "input keygen li link listing main marquee menu meta nav noembed noframes noscript "
    "object ol p param plaintext pre script search section select source style summary "
    "table tbody td template textarea tfoot th thead title tr track ul wbr xmp".split()
)
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
IMPLIED_END = frozenset("dd dt li optgroup option p rb rp rt rtc".split())
SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template".split())
BLOCK_START = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption "
    "figure footer header hgroup main menu nav ol p search section summary ul".split()
)
BLOCK_END = frozenset(
    "address article aside blockquote button center details dialog dir div dl fieldset "
    "figcaption figure footer header hgroup listing main menu nav ol pre search section "
    "summary ul".split()
)
HEAD_CONTENT = frozenset(
    "base basefont bgsound link meta noframes script style template title".split()
)
# Start tags with a rule of their own; any other in the body just opens an element.
RULED = HEAD_CONTENT | BLOCK_START | HEADINGS | FORMATTING | VOID | frozenset(
    "html head body pre listing form table plaintext li dd dt button applet marquee object image textarea xmp iframe "
    "noembed optgroup option rb rtc rp rt".split()
)
# End tags that do more than close the current element of that name.
RULED_END = FORMATTING | frozenset("html body br applet marquee object".split())
RAW_TEXT = ("script", "style", "xmp", "iframe", "noembed", "noframes")
ESCAPABLE_RAW_TEXT = ("title", "textarea")
ASCII_WS = " \t\n\f\r"
_CLASS = re.compile(r"[^ \t\n\f\r]+")
_BUTTON = frozenset(("button",))
_LISTS = frozenset(("ol", "ul"))
# Text up to a tag, and that tag where every tokenizer reads it alike: an end tag, a start tag whose attributes are
# all in double quotes and free of character references, or a doctype.
_PLAIN = re.compile(
    r"""([^<]*)<(?:/([a-zA-Z][a-zA-Z0-9]*)>"""
    r"""|([a-zA-Z][a-zA-Z0-9]*)((?:[ \t\n\f]+[a-zA-Z][-a-zA-Z0-9_:.]*="[^"&]*")*)[ \t\n\f]*/?>"""
    r"""|(?i:!doctype)[^>]*>)""")
_ATTRIBUTE = re.compile(r'([a-zA-Z][-a-zA-Z0-9_:.]*)="([^"]*)"')


class Element:
    """A DOM element; text children are plain ``str`` objects."""

    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str]):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent: Element | None = None

    def append(self, child) -> None:
        if isinstance(child, Element):
            if child.parent is not None:
                child.parent.children.remove(child)
            child.parent = self
        self.children.append(child)

    def append_text(self, text: str) -> None:
        children = self.children
        if children and isinstance(children[-1], str):
            children[-1] += text
        else:
            children.append(text)


class TreeBuilder(HTMLParser):
    """Builds an HTML5-shaped element tree from one document."""

    CDATA_CONTENT_ELEMENTS = RAW_TEXT + ESCAPABLE_RAW_TEXT

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.document = Element("#document", {})
        self.html: Element | None = None
        self.head: Element | None = None
        self.body: Element | None = None
        self.stack: list[Element] = []
        self.afe: list = []
        self.mode = "before_html"
        self.skip_lf = False
        self.has_paragraph = False

    # -- entry point -------------------------------------------------------

    def build(self, text: str) -> Element:
        text = text.replace("\r\n", "\n").replace("\r", "\n").replace("\x00", "")
        rest = text[self._plain_tokens(text):]
        self.rawdata = ""
        self.feed(rest)
        self._finish(self.rawdata)
        self.rawdata = ""
        if self.html is None:
            self._ensure_body()
        return self.document

    def _plain_tokens(self, text: str) -> int:
        """Handle the tokens of ``text`` up to the first unusual one; returns where that begins.

        Nearly all tags of a page are plain, and one pattern finds them much
        faster than the tokenizer, which reads the others and whatever follows
        a comment or a broken tag.
        """
        self.rawdata = text
        at, plain = 0, _PLAIN.match
        while True:
            token = plain(text, at)
            if token is not None:
                data, end, start, attrs = token.groups()
                in_body, stack = self.mode == "in_body", self.stack
                if data:
                    if "&" in data:
                        data = unescape(data)
                    if in_body and not self.skip_lf and (not self.afe or self.afe[-1] in stack):
                        stack[-1].append_text(data)
                    else:
                        self.handle_data(data)
                        in_body, stack = self.mode == "in_body", self.stack
                at = token.end()
                if end is not None:
                    end = end.lower()
                    if in_body and stack[-1].tag == end and end not in RULED_END:
                        stack.pop()
                    else:
                        self._end(end)
                    continue
                if start is None:
                    continue
                tag, clean = start.lower(), {}
                if attrs:
                    for name, value in _ATTRIBUTE.findall(attrs):
                        clean.setdefault(name.lower(), value)
                if in_body:
                    self._start_in_body(tag, clean)
                else:
                    self._start(tag, clean)
                if tag not in self.CDATA_CONTENT_ELEMENTS:
                    continue
                self.set_cdata_mode(tag)
            else:
                tag_at = text.find("<", at)
                if tag_at < 0 or not text[tag_at + 1:tag_at + 2].isalpha() or not text[tag_at + 1].isascii():
                    return at
                if self.check_for_whole_start_tag(tag_at) < 0:
                    return at
                if tag_at > at:
                    self.handle_data(unescape(text[at:tag_at]))
                at = self.parse_starttag(tag_at)
                if self.cdata_elem is None:
                    continue
            tag = self.cdata_elem
            close = re.compile(rf"</\s*{tag}", re.IGNORECASE).search(text, at)
            if close is None or not text.startswith(f"</{tag}>", close.start()):
                return at
            if close.start() > at:
                self.handle_data(text[at:close.start()])
            self._end(tag)
            self.clear_cdata_mode()
            at = close.end() + 1

    def _finish(self, rest: str) -> None:
        """Apply end-of-file rules to whatever the tokenizer held back."""
        if rest:
            if self.cdata_elem is not None:
                self.handle_data(rest)
            elif rest.startswith("<"):
                if rest in ("<", "</"):
                    self.handle_data(rest)
                # otherwise EOF inside a tag or comment: the token is dropped
            else:
                self.handle_data(unescape(rest))
        self._ensure_body()

    # -- tokenizer callbacks ----------------------------------------------

    def handle_starttag(self, tag, attrs):
        clean: dict[str, str] = {}
        for name, value in attrs:
            if name not in clean:
                clean[name] = "" if value is None else value
        self._start(tag, clean)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)

    def handle_endtag(self, tag):
        self._end(tag)

    def handle_data(self, data):
        if self.cdata_elem in ESCAPABLE_RAW_TEXT:
            data = unescape(data)
        if self.skip_lf:
            self.skip_lf = False
            if data.startswith("\n"):
                data = data[1:]
        if not data:
            return
        if self.mode != "in_body":
            if self.cdata_elem is not None and self.stack:
                self.stack[-1].append_text(data)
                return
            stripped = data.lstrip(ASCII_WS)
            lead = data[: len(data) - len(stripped)]
            if lead and self.mode == "in_head":
                self.stack[-1].append_text(lead)
            if not stripped:
                return
            self._ensure_body()
            data = stripped
        if self.cdata_elem is None:
            self._reconstruct()
        self.stack[-1].append_text(data)

    def handle_comment(self, data):
        pass

    def handle_decl(self, decl):
        pass

    def handle_pi(self, data):
        pass

    def unknown_decl(self, data):
        pass

    # -- insertion helpers -------------------------------------------------

    def _insert(self, tag: str, attrs: dict[str, str]) -> Element:
        el, stack = Element(tag, attrs), self.stack
        el.parent = parent = stack[-1]
        parent.children.append(el)
        stack.append(el)
        if tag == "p":
            self.has_paragraph = True
        return el

    def _insert_void(self, tag: str, attrs: dict[str, str]) -> None:
        self._insert(tag, attrs)
        self.stack.pop()

    def _open_html(self, attrs=None) -> None:
        self.html = Element("html", attrs or {})
        self.document.append(self.html)
        self.stack = [self.html]
        self.mode = "before_head"

    def _open_head(self, attrs=None) -> None:
        self.head = self._insert("head", attrs or {})
        self.mode = "in_head"

    def _ensure_body(self) -> None:
        if self.mode == "before_html":
            self._open_html()
        if self.mode == "before_head":
            self._open_head()
        if self.mode == "in_head":
            while self.stack and self.stack[-1] is not self.head:
                self.stack.pop()
            if self.stack:
                self.stack.pop()
            self.mode = "after_head"
        if self.mode == "after_head":
            self.body = self._insert("body", {})
            self.mode = "in_body"

    def _merge_attrs(self, el: Element | None, attrs: dict[str, str]) -> None:
        if el is not None:
            for k, v in attrs.items():
                el.attrs.setdefault(k, v)

    # -- scope -------------------------------------------------------------

    def _in_scope(self, tags, extra=frozenset()) -> bool:
        for node in reversed(self.stack):
            if node.tag in tags:
                return True
            if node.tag in SCOPE_BOUNDARY or node.tag in extra:
                return False
        return False

    def _element_in_scope(self, target: Element) -> bool:
        for node in reversed(self.stack):
            if node is target:
                return True
            if node.tag in SCOPE_BOUNDARY:
                return False
        return False

    def _implied_end(self, keep: str | None = None) -> None:
        while self.stack and self.stack[-1].tag in IMPLIED_END and self.stack[-1].tag != keep:
            self.stack.pop()

    def _pop_until(self, tags) -> None:
        while self.stack:
            node = self.stack.pop()
            if node.tag in tags:
                return

    def _close_p(self) -> None:
        if self.has_paragraph and self._in_scope(("p",), _BUTTON):
            self._implied_end("p")
            self._pop_until(("p",))

    # -- active formatting elements ----------------------------------------

    def _push_formatting(self, el: Element) -> None:
        same = []
        for i in range(len(self.afe) - 1, -1, -1):
            e = self.afe[i]
            if e is MARKER:
                break
            if e.tag == el.tag and e.attrs == el.attrs:
                same.append(i)
        if len(same) >= 3:
            del self.afe[same[-1]]
        self.afe.append(el)

    def _reconstruct(self) -> None:
        afe = self.afe
        if not afe:
            return
        last = afe[-1]
        if last is MARKER or last in self.stack:
            return
        i = len(afe) - 1
        while i > 0 and afe[i - 1] is not MARKER and afe[i - 1] not in self.stack:
            i -= 1
        for j in range(i, len(afe)):
            old = afe[j]
            afe[j] = self._insert(old.tag, dict(old.attrs))

    def _clear_to_marker(self) -> None:
        while self.afe:
            if self.afe.pop() is MARKER:
                return

    def _adoption(self, subject: str) -> None:
        stack, afe = self.stack, self.afe
        cur = stack[-1]
        if afe and afe[-1] is cur and cur.tag == subject:
            stack.pop()
            afe.pop()
            return
        if cur.tag == subject and cur not in afe:
            stack.pop()
            return
        for _ in range(8):
            fe = None
            for k in range(len(afe) - 1, -1, -1):
                e = afe[k]
                if e is MARKER:
                    break
                if e.tag == subject:
                    fe = e
                    break
            if fe is None:
                self._other_end(subject)
                return
            if fe not in stack:
                afe.remove(fe)
                return
            if not self._element_in_scope(fe):
                return
            fi = stack.index(fe)
            fb = None
            for node in stack[fi + 1:]:
                if node.tag in SPECIAL:
                    fb = node
                    break
            if fb is None:
                del stack[fi:]
                afe.remove(fe)
                return
            common = stack[fi - 1]
            bookmark = afe.index(fe)
            last = fb
            ni = stack.index(fb)
            inner = 0
            while True:
                inner += 1
                ni -= 1
                node = stack[ni]
                if node is fe:
                    break
                if inner > 3 and node in afe:
                    k = afe.index(node)
                    del afe[k]
                    if k < bookmark:
                        bookmark -= 1
                if node not in afe:
                    del stack[ni]
                    continue
                clone = Element(node.tag, dict(node.attrs))
                afe[afe.index(node)] = clone
                stack[ni] = clone
                if last is fb:
                    bookmark = afe.index(clone) + 1
                clone.append(last)
                last = clone
            common.append(last)
            clone = Element(fe.tag, dict(fe.attrs))
            moved = fb.children
            fb.children = []
            for child in moved:
                if isinstance(child, Element):
                    child.parent = clone
            clone.children = moved
            fb.append(clone)
            k = afe.index(fe)
            del afe[k]
            if k < bookmark:
                bookmark -= 1
            afe.insert(bookmark, clone)
            stack.remove(fe)
            stack.insert(stack.index(fb) + 1, clone)

    # -- start tags --------------------------------------------------------

    def _start(self, tag: str, attrs: dict[str, str]) -> None:
        if self.mode == "before_html":
            if tag == "html":
                self._open_html(attrs)
                return
            self._open_html()
        if self.mode == "before_head":
            if tag == "html":
                self._merge_attrs(self.html, attrs)
                return
            if tag == "head":
                self._open_head(attrs)
                return
            self._open_head()
        if self.mode == "in_head":
            if tag in HEAD_CONTENT or tag == "noscript":
                self._insert_head_content(tag, attrs)
                return
            if tag == "head":
                return
            if tag == "html":
                self._merge_attrs(self.html, attrs)
                return
            self._ensure_body_from_head()
        if self.mode == "after_head":
            if tag == "body":
                self.body = self._insert("body", attrs)
                self.mode = "in_body"
                return
            if tag in HEAD_CONTENT and self.head is not None:
                self.stack.append(self.head)
                self._insert_head_content(tag, attrs)
                self.stack.remove(self.head)
                return
            if tag == "head":
                return
            if tag == "html":
                self._merge_attrs(self.html, attrs)
                return
            self._ensure_body()
        self._start_in_body(tag, attrs)

    def _ensure_body_from_head(self) -> None:
        while self.stack and self.stack[-1] is not self.head:
            self.stack.pop()
        if self.stack:
            self.stack.pop()
        self.mode = "after_head"

    def _insert_head_content(self, tag: str, attrs: dict[str, str]) -> None:
        if tag in VOID:
            self._insert_void(tag, attrs)
        else:
            self._insert(tag, attrs)

    def _start_in_body(self, tag: str, attrs: dict[str, str]) -> None:
        if tag in BLOCK_START:
            self._close_p()
            self._insert(tag, attrs)
        elif tag not in RULED:
            self._reconstruct()
            self._insert(tag, attrs)
        elif tag == "html":
            self._merge_attrs(self.html, attrs)
        elif tag in HEAD_CONTENT:
            self._insert_head_content(tag, attrs)
        elif tag == "body":
            self._merge_attrs(self.body, attrs)
        elif tag == "head":
            pass
        elif tag in HEADINGS:
            self._close_p()
            if self.stack[-1].tag in HEADINGS:
                self.stack.pop()
            self._insert(tag, attrs)
        elif tag in ("pre", "listing"):
            self._close_p()
            self._insert(tag, attrs)
            self.skip_lf = True
        elif tag in ("form", "table", "plaintext"):
            self._close_p()
            self._insert(tag, attrs)
        elif tag == "li":
            self._list_item(("li",))
            self._close_p()
            self._insert(tag, attrs)
        elif tag in ("dd", "dt"):
            self._list_item(("dd", "dt"))
            self._close_p()
            self._insert(tag, attrs)
        elif tag == "button":
            if self._in_scope(("button",)):
                self._implied_end()
                self._pop_until(("button",))
            self._reconstruct()
            self._insert(tag, attrs)
        elif tag == "a":
            for k in range(len(self.afe) - 1, -1, -1):
                e = self.afe[k]
                if e is MARKER:
                    break
                if e.tag == "a":
                    self._adoption("a")
                    if e in self.afe:
                        self.afe.remove(e)
                    if e in self.stack:
                        self.stack.remove(e)
                    break
            self._reconstruct()
            self._push_formatting(self._insert(tag, attrs))
        elif tag == "nobr":
            self._reconstruct()
            if self._in_scope(("nobr",)):
                self._adoption("nobr")
                self._reconstruct()
            self._push_formatting(self._insert(tag, attrs))
        elif tag in FORMATTING:
            self._reconstruct()
            self._push_formatting(self._insert(tag, attrs))
        elif tag in ("applet", "marquee", "object"):
            self._reconstruct()
            self._insert(tag, attrs)
            self.afe.append(MARKER)
        elif tag in ("area", "br", "embed", "img", "keygen", "wbr", "input"):
            self._reconstruct()
            self._insert_void(tag, attrs)
        elif tag in ("param", "source", "track"):
            self._insert_void(tag, attrs)
        elif tag == "hr":
            self._close_p()
            self._insert_void(tag, attrs)
        elif tag == "image":
            self._reconstruct()
            self._insert_void("img", attrs)
        elif tag == "textarea":
            self._insert(tag, attrs)
            self.skip_lf = True
        elif tag == "xmp":
            self._close_p()
            self._reconstruct()
            self._insert(tag, attrs)
        elif tag in ("iframe", "noembed"):
            self._insert(tag, attrs)
        elif tag in ("optgroup", "option"):
            if self.stack[-1].tag == "option":
                self.stack.pop()
            self._reconstruct()
            self._insert(tag, attrs)
        elif tag in ("rb", "rtc", "rp", "rt"):
            if self._in_scope(("ruby",)):
                self._implied_end("rtc" if tag in ("rp", "rt") else None)
            self._reconstruct()
            self._insert(tag, attrs)
        else:
            self._reconstruct()
            self._insert_void(tag, attrs)

    def _list_item(self, names) -> None:
        for node in reversed(self.stack):
            if node.tag in names:
                self._implied_end(node.tag)
                self._pop_until((node.tag,))
                return
            if node.tag in SPECIAL and node.tag not in ("address", "div", "p"):
                return

    # -- end tags ----------------------------------------------------------

    def _end(self, tag: str) -> None:
        stack = self.stack
        if stack and stack[-1].tag == tag and tag in self.CDATA_CONTENT_ELEMENTS:
            stack.pop()
            return
        if self.mode != "in_body":
            if self.mode == "in_head" and tag == "head":
                self._ensure_body_from_head()
                return
            if tag in ("body", "html", "br"):
                self._ensure_body()
            else:
                return
        if tag in ("body", "html"):
            return
        if tag in BLOCK_END or tag == "form":
            if self._in_scope((tag,)):
                self._implied_end()
                self._pop_until((tag,))
        elif tag == "p":
            if not self._in_scope(("p",), _BUTTON):
                self._insert("p", {})
            self._close_p()
        elif tag == "li":
            if self._in_scope(("li",), _LISTS):
                self._implied_end("li")
                self._pop_until(("li",))
        elif tag in ("dd", "dt"):
            if self._in_scope((tag,)):
                self._implied_end(tag)
                self._pop_until((tag,))
        elif tag in HEADINGS:
            if self._in_scope(HEADINGS):
                self._implied_end()
                self._pop_until(HEADINGS)
        elif tag in FORMATTING:
            self._adoption(tag)
        elif tag in ("applet", "marquee", "object"):
            if self._in_scope((tag,)):
                self._implied_end()
                self._pop_until((tag,))
                self._clear_to_marker()
        elif tag == "br":
            self._reconstruct()
            self._insert_void("br", {})
        else:
            self._other_end(tag)

    def _other_end(self, tag: str) -> None:
        stack = self.stack
        for i in range(len(stack) - 1, -1, -1):
            node = stack[i]
            if node.tag == tag:
                self._implied_end(tag)
                del stack[stack.index(node):]
                return
            if node.tag in SPECIAL:
                return


def parse(text: str) -> Element:
    """Parse one document into its ``#document`` element."""
    return TreeBuilder().build(text or "")


FIELDS = ("node_ord", "end_ord", "parent_ord", "depth", "ancestors", "tag", "classes", "attrs", "text", "bare_text")


def flatten(doc: Element, keep=None, mask=("span",)) -> list[dict]:
    """Elements of ``doc`` in document order as plain records.

    Every element gets an ordinal in document order, whether kept or not;
    ``keep`` (a set of tag names, or ``None`` for all) selects the records
    returned. ``end_ord`` is the last ordinal inside the element, so node
    ``d`` lies under ``n`` exactly when ``n.node_ord < d.node_ord <= n.end_ord``.
    ``text`` is all descendant text in document order; ``bare_text`` leaves
    out text that sits inside a descendant whose tag is in ``mask``.
    """
    return [dict(zip(FIELDS, row)) for row in element_rows(doc, keep, mask)]


def element_rows(doc: Element, keep=None, mask=("span",)) -> list[list]:
    """The records of :func:`flatten` as lists in the order of ``FIELDS``."""
    rows: list[list] = []
    chunks: list[str] = []
    length = 0  # of all chunks
    hidden: list[tuple[int, int]] = []  # where text under the outermost closed ``mask`` elements lies
    nested: list[tuple] = []  # rows with elements inside, where their text lies and what of it is hidden
    above: list[int] = []  # ordinals of the open elements, innermost first
    counter = 0
    # per open element: its children still to come, its tag and row, and where its text and hidden text begin
    work: list[tuple] = [(iter(doc.children), None, None, 0, 0)]
    while work:
        children, tag, row, start, first_hidden = work[-1]
        for child in children:
            if isinstance(child, str):
                chunks.append(child)
                length += len(child)
                continue
            inner, opened = child.children, None
            if keep is None or child.tag in keep:
                named = child.attrs.get("class")
                opened = [counter, counter, above[0] if above else -1, len(above), above, child.tag,
                          _CLASS.findall(named) if named else [], child.attrs, "", ""]
                rows.append(opened)
            counter += 1
            if len(inner) == 1 and isinstance(inner[0], str):
                text = inner[0]
                chunks.append(text)
                if opened is not None:
                    opened[8] = opened[9] = text
                if child.tag in mask:
                    hidden.append((length, length + len(text)))
                length += len(text)
            elif inner:
                work.append((iter(inner), child.tag, opened, length, len(hidden)))
                above = [counter - 1, *above]
                break
        else:
            work.pop()
            above = above[1:]
            if row is not None:
                row[1] = counter - 1
                nested.append((row, start, length, hidden[first_hidden:]))
            if tag in mask:
                hidden[first_hidden:] = [(start, length)]
    _fill_texts(nested, "".join(chunks))
    return rows


_HEAD_VOID = frozenset("base link meta".split())
_SHORT_RAW = frozenset("script style title".split())
# What a start tag does on the short way through a page; tags without a rule just open an element.
_SHORT = (dict.fromkeys(RULED, "unknown") | dict.fromkeys(FORMATTING - {"a", "nobr"}, None)
          | dict.fromkeys(BLOCK_START | HEADINGS | {"form", "table"}, "block") | dict.fromkeys(_SHORT_RAW, "raw")
          | dict.fromkeys("area br embed img input wbr".split(), "void") | {"li": "item", "a": "single", "button": "single"})


def straight_rows(text: str, keep=None, mask=("span",), marks=None) -> list[list] | None:
    """``element_rows(parse(text))`` in one pass without a tree, or ``None`` for a page that needs the tree builder.

    That is a page with tags that are not plain, or where an element is closed
    by other than its own end tag, save for a paragraph or list item that ends
    with its block or with the next item. Elements that surely lack ``marks``
    (see :func:`arrow_mapper`) may be left out.
    """
    # One class name of each set: a plain tag without it in its attributes can't have them all.
    signs = None if marks is None else {tag: [max(classes, key=len, default="") for classes in sets] for tag, sets in marks.items()}
    if "\r" in text or "\x00" in text:
        text = text.replace("\r\n", "\n").replace("\r", "\n").replace("\x00", "")
    rows: list[list] = []
    chunks: list[str] = []
    length = 0
    hidden: list[tuple[int, int]] = []
    nested: list[tuple] = []
    tags: list[str] = []  # of the open elements, outermost first; the lists below go with it
    ordinals: list[int] = []
    opened: list[tuple] = []  # row, where text and hidden text begin
    counter = paragraphs = 0
    mode = "before_html"
    at, size, plain, rules = 0, len(text), _PLAIN.match, _SHORT.get

    def close(counter, length):
        tag, own = tags.pop(), opened.pop()
        del ordinals[-1]
        if own is not None:
            row, start, first_hidden = own
            if row is not None:
                row[1] = counter - 1
                if length > start:
                    nested.append((row, start, length, hidden[first_hidden:]))
            if tag in mask:
                hidden[first_hidden:] = [(start, length)]

    while at < size:
        token = plain(text, at)
        if token is None:
            break
        data, end, tag, attrs = token.groups()
        at = token.end()
        if data:
            if mode != "in_body":
                if data.strip(ASCII_WS):
                    return None
                if mode != "in_head":
                    data = ""
            elif "&" in data:
                data = unescape(data)
            chunks.append(data)
            length += len(data)
        if end is not None:
            end = end.lower()
            if mode != "in_body":
                if mode != "in_head" or end != "head":
                    return None
                close(counter, length)
                mode = "after_head"
            elif tags[-1] == end and end != "body":
                if end == "p":
                    paragraphs -= 1
                del tags[-1], ordinals[-1]
                own = opened.pop()
                if own is not None:
                    row, start, first_hidden = own
                    if row is not None:
                        row[1] = counter - 1
                        if length > start:
                            nested.append((row, start, length, hidden[first_hidden:]))
                    if end in mask:
                        hidden[first_hidden:] = [(start, length)]
            elif end in BLOCK_END and tags[-1] in ("p", "li") and tags[-2] == end:
                if tags[-1] == "p":
                    paragraphs -= 1
                close(counter, length)
                close(counter, length)
            elif end not in ("body", "html"):
                return None
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if mode == "in_body":
            kind = rules(tag)
            if kind == "block":
                if paragraphs:
                    if tags[-1] != "p":
                        return None
                    paragraphs -= 1
                    close(counter, length)
                if tag == "p":
                    paragraphs += 1
                elif tag in HEADINGS and tags[-1] in HEADINGS:
                    return None
            elif kind == "item":
                if tags[-1] == "li":
                    close(counter, length)
                elif tags[-1] not in _LISTS:
                    return None
                if paragraphs:
                    return None
            elif kind == "unknown" or kind == "single" and tag in tags:
                return None
        elif mode == "in_head":
            kind = "void" if tag in _HEAD_VOID else "raw"
            if kind == "raw" and tag not in _SHORT_RAW:
                return None
        elif (mode, tag) == ("before_html", "html"):
            mode, kind = "before_head", None
        elif (mode, tag) == ("before_head", "head"):
            mode, kind = "in_head", None
        elif (mode, tag) == ("after_head", "body"):
            mode, kind = "in_body", None
        else:
            return None
        row = None
        if (keep is None or tag in keep) and (signs is None or any(map(attrs.__contains__, signs[tag]))):
            own = {}
            if attrs:
                for name, value in _ATTRIBUTE.findall(attrs):
                    own.setdefault(name.lower(), value)
            named = own.get("class")
            row = [counter, counter, ordinals[-1] if ordinals else -1, len(ordinals), ordinals[::-1], tag,
                   _CLASS.findall(named) if named else [], own, "", ""]
            rows.append(row)
        counter += 1
        if kind == "void":
            continue
        tags.append(tag)
        ordinals.append(counter - 1)
        opened.append((row, length, len(hidden)) if row is not None or tag in mask else None)
        if kind == "raw":
            ends = re.compile(rf"</\s*{tag}", re.IGNORECASE).search(text, at)
            if ends is None or not text.startswith(f"</{tag}>", ends.start()):
                return None
            data = text[at:ends.start()]
            if tag == "title" and "&" in data:
                data = unescape(data)
            chunks.append(data)
            length += len(data)
            close(counter, length)
            at = ends.end() + 1
    if mode != "in_body":
        return None
    if at < size:
        data = text[at:]
        if "<" in data or "&" in data:
            return None
        chunks.append(data)
        length += len(data)
    while tags:
        close(counter, length)
    _fill_texts(nested, "".join(chunks))
    return rows


def _fill_texts(nested, text: str) -> None:
    """Set the texts of rows from where they lie in ``text`` and which parts of it are hidden."""
    for row, start, end, gaps in nested:
        row[8] = row[9] = text[start:end]
        if gaps:
            shown = []
            for gap_start, gap_end in gaps:
                shown.append(text[start:gap_start])
                start = gap_end
            row[9] = "".join(shown) + text[start:end]


def page_rows(text: str, keep=None, mask=("span",), marks=None) -> list[list]:
    """The records of a page as lists in the order of ``FIELDS``, of those with ``marks`` if given."""
    rows = straight_rows(text, keep, mask, marks)
    if rows is None:
        rows = element_rows(parse(text), keep, mask)
    return rows if marks is None else [row for row in rows if any(classes.issubset(row[6]) for classes in marks[row[5]])]


def arrow_mapper(names, html_col, keep, mask, slice_rows=128, fields=FIELDS, marks=None):
    """A ``mapInArrow`` function adding a ``nodes`` column to Arrow batches.

    ``fields`` are those of ``FIELDS`` that each element keeps, in their order.
    With ``marks``, an element stays only if it has all classes of one of its tag's sets there.
    Input rows are handled ``slice_rows`` at a time, which bounds the Python
    memory held for one output batch.
    """
    from itertools import accumulate, chain

    import pyarrow as pa

    texts, numbers = pa.string(), pa.int32()

    def offsets(lists):
        return pa.array(accumulate(map(len, lists), initial=0), numbers)

    def lists_of(kind, lists):
        return pa.ListArray.from_arrays(offsets(lists), pa.array(list(chain.from_iterable(lists)), kind))

    def node_lists(htmls):
        """The records of every page as an Arrow list, null for a page without a body."""
        rows, starts = [], []
        for html in htmls:
            starts.append(None if html is None else len(rows))
            if html is not None:
                rows += page_rows(html, keep, mask, marks)
        columns = dict(zip(FIELDS, zip(*rows) if rows else [()] * len(FIELDS)))
        attrs = columns["attrs"]
        arrays = {name: pa.array(columns[name], numbers) for name in ("node_ord", "end_ord", "parent_ord", "depth") if name in fields}
        arrays |= {name: pa.array(columns[name], texts) for name in ("tag", "text", "bare_text") if name in fields}
        if "ancestors" in fields:
            arrays["ancestors"] = lists_of(numbers, columns["ancestors"])
        arrays["classes"] = lists_of(texts, columns["classes"])
        arrays["attrs"] = pa.MapArray.from_arrays(
            offsets(attrs), pa.array(list(chain.from_iterable(attrs)), texts),
            pa.array([value for own in attrs for value in own.values()], texts))
        nodes = pa.StructArray.from_arrays([arrays[name] for name in fields], fields)
        return pa.ListArray.from_arrays(pa.array([*starts, len(attrs)], numbers), nodes)

    def run(batches):
        for batch in batches:
            for off in range(0, batch.num_rows, slice_rows):
                part = batch.slice(off, slice_rows)
                nodes = node_lists(part.column(html_col).to_pylist())
                cols = [part.column(n) for n in names]
                yield pa.RecordBatch.from_arrays(cols + [nodes], names=list(names) + ["nodes"])

    return run
