"""Single-pass, linear-time parsing of an HTML page into text blocks and their containers."""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape

# HTML elements, grouped by their role in text extraction.
CONTAINER_TAGS = set("article body center div main section table td ul ol dl".split())
BLOCK_TAGS = set(
    "address blockquote caption dd details dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hgroup "
    "hr li p pre summary th tr".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
CONTROL_TAGS = set(
    "audio button canvas iframe noscript object select svg template video".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Keywords in a class, id or role that indicate boilerplate or article content.
BOILERPLATE_KEYWORDS = set(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies dialog disqus footer gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pager pagination popup "
    "promo recommended related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
ARTICLE_KEYWORDS = set("article content entry main post story".split())

_TAG_BODY = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+"""
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    rf"|<(script|style|title|textarea)(?=[\s>]){_TAG_BODY}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_TAG_BODY})>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_SEPARATORS = " \t\n\r\xa0|·•»"
_TEXT_BREAK_TAGS = CONTAINER_TAGS | BLOCK_TAGS | BOILERPLATE_TAGS

# The fraction of a container's prose score that propagates to its parent, then the multipliers for
# an <article> tag, an article keyword, and being nested inside boilerplate.
_INHERITED = 0.8
_ARTICLE_BONUS = 3.0
_NAMED_BONUS = 1.2
_BURIED_PENALTY = 0.05


@dataclass(eq=False)
class Container:
    """An element that may contain the article, or boilerplate (``furniture``) to be excluded."""

    tag: str
    step: str
    parent: "Container | None" = None
    depth: int = 0
    furniture: bool = False
    buried: bool = False
    bonus: float = 1.0
    prose: float = 0.0
    characters: int = 0
    linked_characters: int = 0
    links: int = 0

    @property
    def path(self) -> list[str]:
        """The tag-and-class path from the root, with numbers replaced by a placeholder."""
        segments, container = [], self
        while container.parent:
            segments.append(container.step)
            container = container.parent
        return segments[::-1]

    @property
    def score(self) -> float:
        """The weighted prose score. Inside boilerplate, only containers with a bonus can score."""
        if self.furniture or self.buried and self.bonus == 1:
            return 0.0
        return self.prose * self.bonus * (_BURIED_PENALTY if self.buried else 1)

    def settle(self) -> None:
        """Flag an unlabeled menu by its link density, or else add the counts to the parent.

        Must be called on all children first.
        """
        if (
            self.links >= 3
            and self.linked_characters > 0.8 * self.characters
            and self.bonus == 1
        ):
            self.furniture = True
        if self.parent and not self.furniture:
            self.parent.prose += _INHERITED * self.prose
            self.parent.characters += self.characters
            self.parent.linked_characters += self.linked_characters
            self.parent.links += self.links


def _build_container(tag: str, raw_attrs: str, parent: Container) -> Container:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    classes = _STATE_CLASS.sub("", attrs.get("class", ""))
    names = [classes, attrs.get("role", ""), attrs.get("itemprop", "")]
    names += [attrs.get("id", "")] * (tag in CONTAINER_TAGS)
    words = {word.lower() for word in _NAME_WORDS.findall(" ".join(names))}
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    is_hidden = is_hidden or _HIDDEN_STYLE.search(attrs.get("style", ""))
    has_boilerplate_keyword = tag in _TEXT_BREAK_TAGS and words & BOILERPLATE_KEYWORDS
    is_boilerplate = tag != "body" and (
        tag in BOILERPLATE_TAGS
        or tag in CONTROL_TAGS
        or is_hidden
        or has_boilerplate_keyword
    )
    normalized_classes = (
        [] if tag == "body" else sorted(set(re.sub(r"\d+", "#", classes).split()))
    )
    bonus = _NAMED_BONUS if {tag, *words} & ARTICLE_KEYWORDS else 1.0
    return Container(
        tag,
        step=".".join([tag, *normalized_classes]),
        parent=parent,
        depth=parent.depth + 1,
        furniture=bool(is_boilerplate),
        buried=parent.furniture or parent.buried,
        bonus=_ARTICLE_BONUS if tag == "article" else bonus,
    )


class Outline:
    """The containers and text blocks of a page. Accepts any string, including malformed HTML."""

    def __init__(self, html: str) -> None:
        self._top = Container("", "")
        self._containers = [self._top]
        self._open = Counter()
        self._blocks: list[tuple[Container, str]] = []
        self._pending: list[str] = []
        self._in_link, offset = False, 0
        for match in _MARKUP.finditer(html):
            self._add_text(html[offset : match.start()])
            offset = match.end()
            if match[3]:
                self._add_tag(match[3].lower(), match[4], closing=bool(match[2]))
        self._add_text(html[offset:])
        self._end_block()
        for container in reversed(self._containers):
            container.settle()

    def best(self) -> Container | None:
        """Return the highest-scoring container, or None if all scores are zero."""
        best = max(self._containers, key=lambda container: container.score)
        return best if best.score else None

    def at(self, paths: Iterable[list[str]]) -> Container | None:
        """Return the highest-scoring container at the first matching path, or None."""
        for path in paths:
            candidates = [
                c for c in self._containers if c.depth == len(path) and not c.furniture
            ]
            if candidates := [
                container for container in candidates if container.path == path
            ]:
                return max(candidates, key=lambda container: container.score)
        return None

    def text(self, root: Container | None) -> str:
        """Return the joined text blocks under ``root``, excluding nested boilerplate."""
        included = {root} if root else set()
        for container in self._containers:
            if container.parent in included and not container.furniture:
                included.add(container)
        return "\n\n".join(
            text for container, text in self._blocks if container in included
        )

    def _add_text(self, text: str) -> None:
        if text and not self._inline_furniture():
            text = (
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            self._pending.append(text)
            num_chars = len(text.strip(_SEPARATORS))
            self._top.characters += num_chars
            if self._in_link:
                self._top.linked_characters += num_chars
            else:
                self._top.prose += num_chars

    def _inline_furniture(self) -> bool:
        """Return whether the current element is inline boilerplate.

        Its text is dropped without ending the enclosing block.
        """
        return self._top.furniture and self._top.tag not in _TEXT_BREAK_TAGS

    def _add_tag(self, tag: str, raw_attrs: str, closing: bool) -> None:
        if tag in _TEXT_BREAK_TAGS:
            self._end_block()
            if not closing and (self._top.tag == "p" or self._top.tag == tag == "li"):
                self._close()
        elif tag == "br":
            self._pending.append(" ")
        elif tag == "a":
            self._in_link = not closing and "href" in raw_attrs.lower()
            self._top.links += self._in_link
        if closing:
            while self._open[tag] and self._close() != tag:
                pass
        elif tag not in VOID_TAGS and (
            tag in _TEXT_BREAK_TAGS or not raw_attrs.endswith("/")
        ):
            self._open_element(tag, raw_attrs)

    def _open_element(self, tag: str, raw_attrs: str) -> None:
        is_tracked = tag in CONTAINER_TAGS or self._open[tag]
        if tag != "html" and (
            is_tracked or raw_attrs or tag in BOILERPLATE_TAGS or tag in CONTROL_TAGS
        ):
            container = _build_container(tag, raw_attrs, self._top)
            if is_tracked or container.furniture:
                container.furniture |= self._inline_furniture()
                self._containers.append(container)
                self._top = container
                self._open[tag] += 1

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            container = self._top
            while container.parent and container.tag not in _TEXT_BREAK_TAGS:
                container = container.parent
            self._blocks.append((container, text))
            self._in_link = False
        self._pending.clear()

    def _close(self) -> str:
        """Close the innermost open element, and return its tag."""
        closed, self._top = self._top, self._top.parent
        self._open[closed.tag] -= 1
        return closed.tag
