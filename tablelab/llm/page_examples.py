"""Made-up pages with known main text, to train the page model on.

Each page is put together from common building blocks of web pages. Elements that
belong to the main text carry the attribute ``data-main="1"``, all other blocks
``data-main="0"``; wrappers that hold both carry none.
"""

from __future__ import annotations

from random import Random

WORDS = (
    "the river rose after three days of rain and people moved their boats uphill while engineers checked old bridges "
    "for damage nobody had seen so much water since spring of last year when a dam upstream had to be opened at night"
).split()

WRAPPERS = (
    "<article {m}>{}</article>", '<main {m}><article {m} class="post">{}</article></main>', '<div {m} class="article-body">{}</div>',
    '<div {m} id="content">{}</div>', "<main {m}>{}</main>", '<section {m} class="entry-content">{}</section>',
    '<div {m} class="story-text">{}</div>', "<div {m}>{}</div>", "<article {m}><div {m}>{}</div></article>", "{}",
)
BEFORE = (
    "<nav {b}><ul {b}>{links}</ul></nav>", '<header {b}><div {b} class="logo">{short}</div></header>',
    '<div {b} class="menu">{links}</div>', '<div {b} id="masthead" class="site-header">{short}</div>',
    '<div {b} class="ad">{text}</div>', '<div {b} class="cookie-notice">{text}</div>', '<div {b} class="banner promo">{text}</div>',
    '<ol {b} class="breadcrumbs">{links}</ol>', '<div {b} role="alert" class="notice consent">{text}</div>', '<div {b} id="navbar">{links}</div>',
)
WITHIN = (
    '<div {b} class="ad">{text}</div>', "<aside {b}>{text}</aside>", '<div {b} class="share social">{short}</div>',
    '<div {b} class="related">{links}</div>', '<form {b}><label {b}>{short}</label><button {b}>{short}</button></form>',
    '<div {b} class="newsletter signup">{text}</div>', '<div {b} class="advertisement sponsored">{text}</div>',
)
AFTER = (
    "<footer {b}>{text}</footer>", '<div {b} id="footer" class="copyright">{text}</div>', "<aside {b}><p {b}>{text}</p></aside>",
    '<div {b} class="sidebar widget"><p {b}>{text}</p><ul {b}>{links}</ul></div>',
    '<section {b} class="comments"><div {b} class="comment"><p {b}>{text}</p></div><div {b} class="comment reply"><p {b}>{text}</p></div></section>',
    '<div {b} id="comments"><h3 {b}>{short}</h3><ul {b}><li {b}>{text}</li><li {b}>{text}</li></ul></div>',
    '<form {b} class="search login"><p {b}>{short}</p><select {b}><option {b}>{short}</option></select></form>',
    '<div {b} class="popup modal subscribe"><p {b}>{text}</p></div>', '<div {b} class="recommended"><p {b}>{text}</p></div>',
)
MAIN, BOILERPLATE = 'data-main="1"', 'data-main="0"'


def _sentence(random: Random, least: int, most: int) -> str:
    return " ".join(random.choices(WORDS, k=random.randint(least, most))).capitalize() + "."


def _fill(random: Random, template: str) -> str:
    links = "".join(f"<li {BOILERPLATE}><a href='/'>{random.choice(WORDS)}</a></li>" for _ in range(random.randint(2, 5)))
    return (
        template.replace("{b}", BOILERPLATE).replace("{links}", links).replace("{short}", " ".join(random.choices(WORDS, k=2)))
        .replace("{text}", _sentence(random, 3, 30))
    )


def _main_blocks(random: Random) -> list[str]:
    blocks = [f"<h1 {MAIN}>{_sentence(random, 3, 9)[:-1]}</h1>"]
    for _ in range(random.randint(2, 6)):
        kind = random.random()
        text = _sentence(random, 2, 60)
        if kind < 0.75:
            blocks.append(f"<p {MAIN}>{text}</p>")
        elif kind < 0.83:
            blocks.append(f"<h2 {MAIN}>{_sentence(random, 2, 5)[:-1]}</h2>")
        elif kind < 0.9:
            blocks.append(f"<ul {MAIN}><li {MAIN}>{text}</li><li {MAIN}>{_sentence(random, 2, 12)}</li></ul>")
        elif kind < 0.95:
            blocks.append(f"<blockquote {MAIN}><p {MAIN}>{text}</p></blockquote>")
        else:
            blocks.append(f"<table {MAIN}><tr {MAIN}><td {MAIN}>{text}</td><td {MAIN}>{random.randint(1, 99)}</td></tr></table>")
    return blocks


def labelled_pages(n: int = 45, seed: int = 0) -> list[str]:
    """``n`` pages, each with main text and blocks of boilerplate before, within and after it."""
    random, pages = Random(seed), []
    for i in range(n):
        main = _main_blocks(random)
        if i % 2:
            main.insert(random.randint(1, len(main)), _fill(random, WITHIN[i // 2 % len(WITHIN)]))
        parts = [
            *(_fill(random, BEFORE[(i + k) % len(BEFORE)]) for k in range(2)),
            WRAPPERS[i % len(WRAPPERS)].replace("{m}", MAIN).replace("{}", "".join(main)),
            *(_fill(random, AFTER[(i + 4 * k) % len(AFTER)]) for k in range(2)),
        ]
        body = "".join(parts)
        body = f'<div id="page" class="wrapper">{body}</div>' if i % 3 == 0 else body
        pages.append(f"<html><head {BOILERPLATE}><title {BOILERPLATE}>{_sentence(random, 3, 8)}</title></head><body>{body}</body></html>")
    return pages
