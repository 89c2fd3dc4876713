"""Synthetic labelled pages in common site layouts, used as training data when a crawl has few labelled pages.

The conditional random field ignores word meaning, so the text is placeholder text. Each page uses one of three
styles: semantic tags, `div` elements with descriptive class/id names, or generic elements. As on real sites, names
can be misleading: articles and sections are named after their topics, and other regions have site-specific names.
"""

import random

from orderflow.llm.element_names import (
    CAPTION_PATTERN,
    CUES,
    LABEL_ATTRIBUTE,
    MAIN,
    TOPICAL_WORDS,
)

STYLES = SEMANTIC, NAMED, BARE = range(3)
STYLE_WEIGHTS = (2, 2, 1)
SEMANTIC_TAGS = {"menu": "nav", "header": "header", "footer": "footer", "side": "aside"}
OTHER = "other"
OTHER_CUES = [cue for cue in CUES if cue != "content"]


def labelled_page(seed: int) -> str:
    """Generate a labelled HTML page deterministically from `seed`."""
    return _PageGenerator(seed).page()


class _PageGenerator(random.Random):
    def __init__(self, seed: int):
        super().__init__(seed)
        (self.style,) = self.choices(STYLES, STYLE_WEIGHTS)
        self.paragraph_tag = self.choice(["p", "p", "p", "div"])
        self.article_tag = self.choice(["article", "article", "main"])
        self.uses_names = self.style != BARE

    def page(self) -> str:
        above = self.some(self.notice, self.header, self.menu, self.advert)
        below = self.some(self.teasers, self.comments, self.form, self.advert)
        if (
            self.style == SEMANTIC
            and self.article_tag == "article"
            and self.chance(0.4)
        ):
            below = self.nameless(
                lambda: self.some(self.teasers, self.comments, self.side_note)
            )
        columns = [self.wrapped(self.article() + below), self.some(self.sidebar)]
        self.shuffle(columns)
        if self.style != SEMANTIC and self.chance(0.2):
            footer_row = self.some(
                lambda: f'<tr><td {LABEL_ATTRIBUTE}="{OTHER}">&copy; {self.sentence(2, 25)}</td></tr>'
            )
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                f"</tr>{footer_row}</table>",
            ]
        body = (
            above
            + self.wrapped("".join(columns))
            + self.some(self.footer, self.notice, share=0.7)
        )
        return f"<html><body>{f'<div>{body}</div>' if self.chance(0.4) else body}</body></html>"

    def article(self) -> str:
        builders = [self.paragraph] * 14 + [
            self.subheading,
            self.listing,
            self.quotation,
            self.table,
            self.entries,
        ]
        parts = [
            self.paragraph(),
            *(self.choice(builders)() for _ in range(int(self.expovariate(1 / 8)))),
        ]
        named_builders = [
            self.advert,
            self.teasers,
            self.hidden,
            self.notice,
            self.sidebar,
            self.menu,
            self.side_note,
        ]
        for builder in [
            self.sharing,
            self.form,
            *named_builders * (self.style != BARE),
        ]:
            if self.chance(0.15):
                parts.insert(self.randint(0, len(parts)), self.repeatable(builder()))
        if self.chance(0.2):
            parts.insert(self.randint(1, len(parts)), self.chapter())
        body = self.wrapped(
            self.sections(parts) if self.chance(0.25) else "".join(parts)
        )
        body += self.some(self.signed_thread, share=0.08)
        title = (
            f"<h1>{self.heading_text(2, 12)}</h1>"
            if self.chance(0.85)
            else self.subheading()
        )
        title = (
            self.some(
                lambda: f'<p {LABEL_ATTRIBUTE}="{OTHER}">{self.link(1, 3)}</p>',
                share=0.08,
            )
            + title
        )
        if self.style == BARE:
            return f'<div {LABEL_ATTRIBUTE}="{MAIN}">{title}{body}</div>'
        title += self.some(lambda: self.region("meta", self.words(2, 6)), share=0.2)
        body += self.some(self.comments, self.footer, share=0.15)
        title = f"<header>{title}</header>" if self.chance(0.25) else title
        if self.style == NAMED:
            attribute = (
                f'class="post lorem-{self.topic()}"'
                if self.chance(0.15)
                else self.name("content")
            )
            return f'<div {attribute} {LABEL_ATTRIBUTE}="{MAIN}">{title}{body}</div>'
        tag = self.article_tag
        attribute = self.some(lambda: f'class="lorem-{self.topic()}"', share=0.15)
        if title.startswith("<h1>") and self.chance(0.1):
            return f'<div {LABEL_ATTRIBUTE}="{MAIN}"><div>{title}</div><{tag} {attribute}>{body}</{tag}></div>'
        return f'<{tag} {attribute} {LABEL_ATTRIBUTE}="{MAIN}">{title}{body}</{tag}>'

    def sections(self, parts: list[str]) -> str:
        template = self.choice(
            [
                "<div>{}</div>",
                "<section>{}</section>",
                "<section><div>{}</div></section>",
            ]
        )
        size = self.randint(1, 4)
        use_topic_ids = self.chance(0.4)
        texts = (
            "".join(parts[start : start + size]) for start in range(0, len(parts), size)
        )
        return "".join(
            (
                self.chapter(text)
                if use_topic_ids and self.chance(0.6)
                else template.format(text)
            )
            for text in texts
        )

    def chapter(self, extra_html: str = "") -> str:
        """Generate a section that uses its topic as its id."""
        tag = self.choice(["section", "section", "div"])
        topic = self.topic()
        heading = self.choice(
            [f"<h2>{topic}</h2>", f"<h2>{topic}</h2>", self.subheading(), ""]
        )
        return f'<{tag} id="{topic}">{heading}{self.paragraph()}{extra_html}</{tag}>'

    def repeatable(self, fragment: str) -> str:
        """Usually replace ids with classes, since a fragment embedded in an article may appear more than once."""
        return fragment.replace(' id="', ' class="') if self.chance(0.7) else fragment

    def topic(self) -> str:
        """Generate a topic name that incidentally contains a cue word."""
        if self.chance(0.1):
            return f"{self.choice(CUES[self.choice(OTHER_CUES)].split())}-lorem"
        word = self.choice(sorted(TOPICAL_WORDS))
        return (
            word
            if self.chance(0.5) and not CAPTION_PATTERN.fullmatch(word)
            else f"{word}-lorem"
        )

    def paragraph(self) -> str:
        text = self.sentence(1, 8) if self.chance(0.2) else self.sentence(9, 140)
        link = (
            f" {self.link(1, self.choice([3, 3, 30]))} {self.sentence(3, 20)}"
            if self.chance(0.2)
            else ""
        )
        return f"<{self.paragraph_tag}>{text}{link}</{self.paragraph_tag}>"

    def subheading(self) -> str:
        level = self.randint(2, 4)
        return f"<h{level}>{self.heading_text(1, 8)}</h{level}>"

    def heading_text(self, fewest: int, most: int) -> str:
        return self.link(fewest, most) if self.chance(0.1) else self.words(fewest, most)

    def entries(self) -> str:
        """Generate repeated items that are main content, such as guide steps, interview turns or updates."""
        tag = self.choice(["div", "div", "li", "section", "article"])
        template = (
            "<h3>{}</h3>"
            if tag == "article"
            else self.choice(["<h3>{}</h3>", "<div>{}</div>", "<p>{}</p>"])
        )
        opening = template.format(
            self.choice([self.words, self.words, self.link])(1, 4)
        )
        return self.wrapped(
            self.several(lambda: f"<{tag}>{opening}{self.paragraph()}</{tag}>")
        )

    def listing(self) -> str:
        list_tag, item_tag = self.choice([("ul", "li"), ("ol", "li"), ("dl", "dd")])
        return f"<{list_tag}>{self.several(lambda: f'<{item_tag}>{self.sentence(1, 20)}</{item_tag}>')}</{list_tag}>"

    def quotation(self) -> str:
        tag = self.choice(["blockquote", "pre", "figure"])
        return f"<{tag}>{self.choice([self.paragraph(), self.sentence(4, 40)])}</{tag}>"

    def table(self) -> str:
        row = f"<tr>{self.several(lambda: f'<td>{self.words(1, 4)}</td>', most=3)}</tr>"
        return f"<table>{row * self.randint(1, 3)}</table>"

    def header(self) -> str:
        site_name = self.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"]).format(
            self.choice([self.link, self.words])(1, 4)
        )
        return self.region(
            "header",
            site_name + self.some(lambda: f"<p>{self.sentence(3, 12)}</p>", self.menu),
        )

    def menu(self) -> str:
        return self.region("menu", self.links(1, 3))

    def advert(self) -> str:
        return self.region("advert", self.blurb())

    def notice(self) -> str:
        inner_html = self.blurb() + self.some(
            lambda: f"<button>{self.words(1, 2)}</button>"
        )
        if self.style == SEMANTIC and self.chance(0.25):
            return f'<dialog {LABEL_ATTRIBUTE}="{OTHER}">{inner_html}</dialog>'
        return self.region("notice", inner_html)

    def sharing(self) -> str:
        return self.region("meta", self.links(1, 2))

    def sidebar(self) -> str:
        return self.region(
            "side",
            self.some(self.subheading, self.blurb, lambda: self.links(1, 8), share=0.7),
        )

    def side_note(self) -> str:
        return self.region(
            "side", self.choice([self.sentence(20, 140), self.paragraph()])
        )

    def teasers(self) -> str:
        cards = self.several(
            lambda: self.card(f"<h3>{self.link(3, 10)}</h3>{self.some(self.blurb)}"),
            most=3,
        )
        return self.region("side", self.some(self.subheading) + cards)

    def comments(self) -> str:
        def build_comment_card() -> str:
            author = (
                f"<div>{self.choice([self.link, self.words])(1, 3)}</div>"
                if self.chance(0.7)
                else ""
            )
            return self.card(
                author
                + self.wrapped(
                    f"<p>{self.sentence(3, 40 if self.style == BARE else 120)}</p>"
                )
            )

        def build_plain_comment() -> str:
            return f"<p>{self.sentence(3, 120)}</p>"

        thread = (
            self.several(build_plain_comment, most=12)
            if self.chance(0.3)
            else self.several(build_comment_card, most=6)
        )
        return self.region("comment", self.some(self.subheading) + thread)

    def signed_thread(self) -> str:
        """Generate comments with no class or id, identifiable only by their bylines or `article` tags."""
        tag = self.choice(["div", "li", "article"])
        is_nested = self.style == SEMANTIC and tag == self.article_tag
        byline = self.choice([self.link, self.words])(1, 3) + (
            "" if is_nested and self.chance(0.7) else " 12:30"
        )
        opening = self.choice(["<div>{}</div>", "<p>{}</p>"]).format(byline)
        cards = (
            f"<{tag}>{opening}<p>{self.sentence(3, 120)}</p></{tag}>"
            for _ in range(self.randint(2, 6))
        )
        return self.nameless(lambda: self.region("comment", "".join(cards)))

    def form(self) -> str:
        fields = f"<label>{self.words(1, 4)}</label><input><button>{self.words(1, 2)}</button>"
        if self.chance(0.3):
            return f'<div {LABEL_ATTRIBUTE}="{OTHER}">{fields}</div>'
        return f'<form {LABEL_ATTRIBUTE}="{OTHER}">{self.some(self.subheading, self.blurb)}{fields}</form>'

    def footer(self) -> str:
        line = self.choice(["&copy; {}", "<p>&copy; {}</p>", "{}"]).format(
            self.sentence(2, 25)
        )
        return self.region(
            "footer", self.some(lambda: self.links(1, 3), self.blurb) + line
        )

    def hidden(self) -> str:
        return f'<div hidden {LABEL_ATTRIBUTE}="{OTHER}">{self.blurb()}</div>'

    def region(self, cue: str, inner_html: str) -> str:
        """Wrap `inner_html` in an element labelled as boilerplate."""
        tag = self.choice(["div", "div", "section"])
        attribute = self.name(cue) if self.uses_names else ""
        if (
            self.style == SEMANTIC
            and self.uses_names
            and cue in SEMANTIC_TAGS
            and self.chance(0.8)
        ):
            tag = SEMANTIC_TAGS[cue]
            attribute = attribute if self.chance(0.2) else ""
        elif "<" not in inner_html and self.uses_names and self.chance(0.2):
            tag = "p"
        return f'<{tag} {attribute} {LABEL_ATTRIBUTE}="{OTHER}">{inner_html}</{tag}>'

    def nameless(self, builder) -> str:
        """Call `builder` with semantic tags and class/id names disabled for regions, regardless of page style."""
        previous_uses_names, self.uses_names = self.uses_names, False
        fragment = builder()
        self.uses_names = previous_uses_names
        return fragment

    def wrapped(self, inner_html: str) -> str:
        """Randomly add a wrapper. Its name may suggest main content even when it encloses a whole column."""
        wrappers = [
            "{}",
            "{}",
            "<div>{}</div>",
            f"<div {self.name('content')}>{{}}</div>",
            "<section>{}</section>",
        ]
        wrappers_by_style = {
            BARE: wrappers[:3],
            NAMED: wrappers[:4],
            SEMANTIC: [*wrappers, "<main>{}</main>"],
        }
        return self.choice(wrappers_by_style[self.style]).format(inner_html)

    def card(self, inner_html: str) -> str:
        tag = self.choice(
            ["div", "li", "article"] if self.style == SEMANTIC else ["div", "div", "li"]
        )
        return f"<{tag}>{inner_html}</{tag}>"

    def blurb(self) -> str:
        text = self.sentence(2, 25 if self.style == BARE or self.chance(0.7) else 90)
        return self.choice(["{}", "<p>{}</p>"]).format(
            text + self.some(lambda: f" {self.link(1, 3)}", share=0.3)
        )

    def links(self, fewest: int, most: int) -> str:
        if self.chance(0.6):
            return f"<ul>{self.several(lambda: f'<li>{self.link(fewest, most)}</li>', most=7)}</ul>"
        separator = self.choice([" ", " | "])
        return f"<div>{self.several(lambda: self.link(fewest, most) + separator, most=7)}</div>"

    def link(self, fewest: int, most: int) -> str:
        return f'<a href="/">{self.words(fewest, most)}</a>'

    def name(self, cue: str) -> str:
        word = self.choice(CUES[cue].split())
        if self.chance(0.2):
            return f'{self.choice(["class"] * 9 + ["id"])}="lorem-{word}"'
        return f'{self.choice(["class"] * (4 if word in TOPICAL_WORDS else 1) + ["id"])}="{word}"'

    def sentence(self, fewest: int, most: int) -> str:
        return self.words(fewest, most) + ("." if self.chance(0.8) else "")

    def words(self, fewest: int, most: int) -> str:
        return " ".join(["lorem"] * round(self.triangular(fewest, most, fewest)))

    def several(self, builder, most: int = 4) -> str:
        return "".join(builder() for _ in range(self.randint(1, most)))

    def some(self, *builders, share: float = 0.5) -> str:
        return "".join(builder() for builder in builders if self.chance(share))

    def chance(self, share: float) -> bool:
        return self.random() < share
