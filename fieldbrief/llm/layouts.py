"""Generate synthetic web pages with known main text, in a variety of realistic layouts.

The labelled pages in a corpus often come from only a few sites. Adding synthetic pages to the
training data helps the model weights generalize to other sites.
"""

import random

# Boilerplate type -> (semantic HTML tags, commonly used CSS class names).
_BOILERPLATE_MARKUP = {
    "menu": (
        "nav menu",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination toolbar",
    ),
    "masthead": ("header", "header masthead topbar banner site-header"),
    "notice": (
        "dialog",
        "cookie cookies consent gdpr notice alert popup modal disclaimer",
    ),
    "advert": ("aside", "ad ads advert advertisement sponsor sponsored promo banner"),
    "sidebar": ("aside", "sidebar aside widget complementary side rail"),
    "related": ("aside nav", "related recommended trending popular more"),
    "share": ("nav footer", "share sharing social tags byline meta"),
    "form": ("form", "newsletter subscribe signup login search"),
    "comments": ("", "comment comments replies responses comment-list"),
    "footer": ("footer", "footer contentinfo copyright legal site-footer"),
}
_ARTICLE_CLASSES = (
    "article post entry story content main text body prose entry-content".split()
)
_GENERIC_CLASSES = (
    "box wrap inner col row container block item right left slot bar area c1 x7".split()
)
_MODIFIER_CLASSES = (
    "has-sidebar sidebar-right sidebar-left tag-social category-legal with-ads".split()
)
_SECTION_NAMES = "intro methods results discussion background history outlook".split()
_COMMENT_HEADINGS = [
    "Comments",
    "2 Comments",
    "1 Comment",
    "12 Responses",
    "Reader comments",
]
_COMMENT_HEADINGS += [
    "Replies",
    "Leave a reply",
    "Kommentare",
    "Commentaires",
    "Comentarios",
]


def made_up_page(seed: int) -> tuple[str, str]:
    """Generate a synthetic page and return its HTML and main text."""
    site = _SyntheticSite(random.Random(seed))
    return site.page(), "\n\n".join(site.main_blocks)


class _SyntheticSite:
    """Page generator that uses one markup style: semantic tags, CSS class names, or neither."""

    def __init__(self, rng: random.Random):
        self.main_blocks: list[str] = []
        self._draw = rng
        self._habit = rng.choice(["elements", "elements", "names", "names", "nothing"])
        self._longest = rng.choice([3, 8, 12, 25, 25, 40, 60, 120])
        self._clutter = rng.choice([0, 0.3, 0.6, 1, 1, 1, 1, 1, 1.3, 1.3])

    def page(self) -> str:
        """Render an article with comments, sidebars, header and footer, or sometimes bare text."""
        if self._chance(0.04):
            lines = [
                self._main(1, self._longest, "")
                for _ in range(self._draw.randint(1, 3))
            ]
            return "<div>" * self._draw.randrange(4) + "<br><br>".join(lines)
        content = self._article() + self._some(0.3, "share", "related", "advert")
        content = self._wrapped(content + self._some(0.5, "comments"), 0.6, "main")
        sidebars = [
            self._some(0.15, "menu", "sidebar"),
            self._some(0.4, "sidebar", "advert"),
        ]
        if self._chance(0.08):
            body = f"<table><tr><td>{sidebars[0]}<td>{content}<td>{sidebars[1]}"
            body += (
                f"<tr><td>{self._words(3, 30)}.</table>"
                if self._chance(0.6)
                else "</table>"
            )
        else:
            body = self._wrapped(content.join(sidebars), 0.4)
        header = self._some(0.5, "notice", "masthead", "menu", "advert")
        footer = self._some(0.4, "form", "footer", "notice", "menu")
        markup = self._wrapped(header + body + footer, 0.3)
        markup = f"<form>{markup}</form>" if self._chance(0.04) else markup
        return f"<html><body>{markup}</body></html>" if self._chance(0.8) else markup

    def _article(self) -> str:
        rng = self._draw
        title_tag = rng.choice(
            ["h1"] * 12 + ["h2"] + [""] * (1 if self._clutter else 12)
        )
        title = (
            f"<{title_tag}>{self._main(1, 12, '')}</{title_tag}>" if title_tag else ""
        )
        if title and self._chance(0.25):
            title += f"<p>{self._main(8, 30)}</p>" if self._chance(0.3) else ""
            title = self._part("header", "post-header entry-header title", title)
        template = rng.choice(
            ["<p>{}</p>"] * 12 + ["<div>{}</div>", "<div class=para>{}</div>"]
        )
        template = (
            "{}<br><br>" if self._chance(0.05 if title_tag else 0.4) else template
        )
        sections = [
            self._run(template, i) for i in range(rng.choice([1, 1, 2, 2, 3, 4]))
        ]
        if len(sections) > 1 and self._chance(0.35):
            start_tag = rng.choice(["<section id={}>", "<section>", "<div class=text>"])
            end_tag = "</div>" if "div" in start_tag else "</section>"
            num_bare = rng.randrange(2)
            for i in range(num_bare, len(sections)):
                sections[i] = (
                    start_tag.format(rng.choice(_SECTION_NAMES)) + sections[i] + end_tag
                )
        kinds = ["advert", "related", "share", "form"]
        body = sections[0] + "".join(
            self._some(0.15, *kinds) + section for section in sections[1:]
        )
        markup = title + self._some(0.15, "share") + self._wrapped(body, 0.4)
        return self._wrapped(
            markup + self._some(0.12, *kinds, *["comments"] * 2), 0.8, "article"
        )

    def _run(self, template: str, index: int) -> str:
        """Render a section of paragraphs, optionally with a heading and a list, quote or table."""
        rng = self._draw
        parts = [
            template.format(self._main(1, self._longest))
            for _ in range(rng.randrange(5))
        ]
        parts.insert(self._chance(0.2), template.format(self._main(1, self._longest)))
        if self._chance(0.4):
            tag, item_prefix = rng.choice(
                [
                    ("ul", "<li>"),
                    ("ol", "<li>"),
                    ("table", "<tr><td>"),
                    ("blockquote", "<p>"),
                ]
                + [("dl", "<dd>"), ("blockquote", ""), ("pre", ""), ("figcaption", "")]
            )
            count = 3 if item_prefix else 1
            items = [
                item_prefix + self._main(1, 12, rng.choice(".  ")) for _ in range(count)
            ]
            parts.insert(rng.randint(1, len(parts)), f"<{tag}>{''.join(items)}</{tag}>")
        level = rng.choice("23")
        heading = (
            f"<h{level}>{self._main(1, 7, '')}</h{level}>"
            if index and self._chance(0.7)
            else ""
        )
        return heading + "".join(parts)

    def _furniture(self, kind: str) -> str:
        rng = self._draw
        if kind in ("menu", "related", "share"):
            max_words = 9 if kind == "related" else 3
            links = [f"<a href=/>{self._words(1, max_words)}</a>" for _ in range(4)]
            as_list = kind != "share" and self._chance(0.7)
            content = (
                f"<ul><li>{'<li>'.join(links)}</ul>" if as_list else " | ".join(links)
            )
            content = self._label(0.6 if kind == "related" else 0) + content
        elif kind == "masthead":
            tag = rng.choice(["h1", "div", "p", "span"])
            content = f"<{tag}>{self._words(1, 4)}</{tag}>{self._furniture('menu')}"
        elif kind == "comments":
            content = self._comments()
        else:
            template = "<p>{}.</p>" if kind == "sidebar" or self._chance(0.5) else "{}."
            count = rng.randint(1, 3) if kind in ("sidebar", "footer") else 1
            content = "".join(template.format(self._words(3, 35)) for _ in range(count))
            content = self._label(0.6 if kind in ("sidebar", "form") else 0.1) + content
        if kind == "form":
            return self._part(
                "form", _BOILERPLATE_MARKUP[kind][1], f"<form>{content}<input></form>"
            )
        is_bare = content.startswith(
            "<h3>" if kind == "comments" else "<ul>"
        ) and self._chance(0.4)
        return content if is_bare else self._part(*_BOILERPLATE_MARKUP[kind], content)

    def _comments(self) -> str:
        rng = self._draw
        templates = [
            "<div><span>{}</span><p>{}.</p></div>",
            "<p>{} {}.</p>",
            "<ol><li>{}<p>{}.</ol>",
        ]
        templates += [
            "<p>{} {}.</p>",
            "<article><b>{}</b><p>{}.</p></article>",
            "<div>{} {}.</div>",
        ]
        templates += ["<div class=comment><b>{}</b><p>{}.</p></div>"] * (
            self._habit != "nothing"
        )
        template = rng.choice(templates)
        count = rng.randint(1, 9)
        heading = (
            f"<h3>{rng.choice(_COMMENT_HEADINGS)}</h3>" if self._chance(0.6) else ""
        )
        comments = (
            template.format(self._words(1, 3), self._words(4, 50)) for _ in range(count)
        )
        return heading + "".join(comments)

    def _some(self, probability: float, *kinds: str) -> str:
        sampled_kinds = (
            kind for kind in kinds if self._chance(probability * self._clutter)
        )
        return "".join(map(self._furniture, sampled_kinds))

    def _part(self, semantic_tags: str, class_names: str, content: str) -> str:
        rng = self._draw
        if self._habit == "elements" and semantic_tags and self._chance(0.75):
            tag = rng.choice(semantic_tags.split())
            return f"<{tag}>{content}</{tag}>"
        classes = [] if self._habit == "nothing" else [rng.choice(class_names.split())]
        classes += [rng.choice(_GENERIC_CLASSES)] * self._chance(0.3)
        tag = "section" if self._habit == "elements" and self._chance(0.3) else "div"
        class_attr = f' class="{" ".join(classes)}"' if classes else ""
        return f"<{tag}{class_attr}>{content}</{tag}>"

    def _wrapped(self, content: str, probability: float, tag: str = "") -> str:
        if not self._chance(probability):
            return content
        modifier = (
            f"-{self._draw.choice(_MODIFIER_CLASSES)}" if self._chance(0.25) else ""
        )
        return self._part(tag, self._draw.choice(_ARTICLE_CLASSES) + modifier, content)

    def _label(self, probability: float) -> str:
        return f"<h4>{self._words(1, 4)}</h4>" if self._chance(probability) else ""

    def _main(self, min_words: int, max_words: int, suffix: str = ".") -> str:
        text = (self._words(min_words, max_words) + suffix).strip()
        self.main_blocks.append(text)
        first, _, rest = text.partition(" ")
        return (
            f"<a href=/>{first}</a> {rest}"
            if rest.count(" ") and self._chance(0.2)
            else text
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return f"{self._draw.getrandbits(40)}{' 0' * (self._draw.randint(min_words, max_words) - 1)}"

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability
