"""Handwritten HTML test pages based on common site layouts. They are not part of the model's training data.

All sites and texts are synthetic. Main content blocks start with "Keep" and boilerplate blocks with "Drop".
"""

from tests.llm.support import generate_text

LONG, SHORT = (f"Keep {generate_text(count, count)}." for count in (55, 9))
CHATTER, BLURB = (f"Drop {generate_text(count, count)}." for count in (35, 10))
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Drop {n}</a></li>' for n in range(6))
    + "</ul>"
)

PAGES = {
    "blog": f"""<div id="page" class="site"><header id="masthead"><p class="site-title"><a href="/">Drop</a></p>
        <nav>{MENU}</nav></header><div id="content"><main><article class="post-12 post type-post tag-cookies">
        <header class="entry-header"><h1 class="entry-title">Keep title</h1></header><div class="entry-content">
        <p>{LONG}</p><p>{LONG}</p></div><footer class="entry-footer">Drop tags</footer></article>
        <div id="comments" class="comments-area"><ol><li><article><p>{CHATTER}</p></article></li></ol></div></main>
        <aside id="secondary">{MENU}</aside></div></div>""",
    "paper": f"""<div class="journal-nav">{MENU}</div><article><h1>Keep title</h1><section id="abstract">
        <h2>Keep abstract</h2><p>{LONG}</p></section><section id="sec-related-studies"><h2>Keep related studies</h2>
        <p>{LONG}</p></section><section id="side-effects"><h2>Keep side effects</h2><p>{LONG}</p><p>{SHORT}</p>
        </section><section id="informed-consent"><h2>Keep ethics</h2><p>{SHORT}</p></section></article>
        <footer>{BLURB}</footer>""",
    "manual": f"""<div class="book"><div class="book-sidebar" role="navigation">{MENU}</div><div role="main">
        <div class="section" id="pagination-api"><h1>Keep pagination</h1><p>{LONG}</p><pre>Keep = 1</pre>
        <div class="section" id="cookies"><h2>Keep cookies</h2><p>{LONG}</p></div></div></div></div>
        <div class="footer">Drop &copy;</div>""",
    "news": f"""<header>{MENU}</header><main><article><h1>Keep title</h1><p class="standfirst">{SHORT}</p>
        <div class="story__body"><p>{LONG}</p><div class="mpu-ad-x7">{BLURB}</div><p>{LONG}</p>
        <div class="inline-newsletter-cta"><p>{BLURB}</p><button>Drop</button></div><p>{LONG}</p></div></article>
        <section class="more-trending-now"><h2>Drop more</h2>{MENU}</section></main>""",
    "recipe": f"""<nav>{MENU}</nav><div class="recipe oatmeal-cookies"><h1>Keep cookies</h1><p>{LONG}</p>
        <h2 id="ingredients">Keep ingredients</h2><ul><li>Keep oats</li><li>Keep butter</li></ul><ol><li>{SHORT}</li>
        <li>{LONG}</li></ol></div><div id="cookie-law-info-bar">{BLURB}<button>Drop</button></div>""",
    "encyclopedia": f"""<div id="panel">{MENU}</div><div id="content"><h1>Keep title</h1><div id="bodyContent">
        <p>{LONG}</p><div id="toc" class="toc">{MENU}</div><h2><span id="Legal_status">Keep legal status</span></h2>
        <p>{LONG} <a href="/a">a link</a></p><h2 id="In_popular_culture">Keep popular culture</h2><p>{LONG}</p>
        </div></div><div id="footer"><p>{BLURB}</p></div>""",
    "utility classes": f"""<div class="flex"><nav class="w-64">{MENU}</nav><main class="mx-auto">
        <h1 class="text-3xl">Keep title</h1><div class="prose"><p class="text-lg">{LONG}</p>
        <blockquote>{SHORT}</blockquote><p>{LONG}</p></div></main></div><footer class="py-4">{BLURB}</footer>""",
    "hashed classes": f"""<div class="Header_root__x1">{MENU}</div><div class="Post_root__a9"><h1>Keep title</h1>
        <p>{LONG}</p><p>{LONG}</p></div><div class="Comments_root__k2"><p>{CHATTER}</p><p>{CHATTER}</p></div>
        <div class="Footer_root__q3">{BLURB}</div>""",
    "tables": f"""<table><tr><td colspan="2"><a href="/">Drop home</a></td></tr><tr><td width="20%">{MENU}</td>
        <td><h1>Keep title</h1><p>{LONG}<p>{LONG}</td></tr></table><hr><center>Drop &copy; 1999</center>""",
    "thread inside": f"""<nav>{MENU}</nav><article><h1>Keep title</h1><p>{LONG}</p><p>{LONG}</p>
        <div id="disqus_thread"><p>{CHATTER}</p></div><div class="reader-comments"><p>{CHATTER}</p></div></article>""",
    "policy": f"""<header>{MENU}</header><main id="legal-notice-page"><h1>Keep legal notice</h1><p>{LONG}</p>
        <h2 id="copyright">Keep copyright</h2><p>{LONG}</p></main><footer>{MENU}</footer>""",
    "author box": f"""<div class="topbar">{MENU}</div><div class="container"><div class="post-body">
        <h1>Keep title</h1><p>{LONG}</p><p>{LONG}</p></div><div class="about-the-author"><h3>Drop author</h3>
        <p>{CHATTER}</p></div><div id="related"><h3>Drop</h3>{MENU}</div></div>""",
    "magazine": f"""<div class="c-masthead">{MENU}</div><article class="c-article c-article--social-affairs">
        <h1>Keep title</h1><p>{LONG}</p><figure><figcaption>{SHORT}</figcaption></figure><p>{LONG}</p>
        <aside class="c-pullout">{BLURB}</aside><p>{LONG}</p></article><div class="c-footer">{MENU}</div>""",
    "release notes": f"""<nav>{MENU}</nav><main><h1>Keep version 3</h1><section id="navigation-changes">
        <h2>Keep navigation changes</h2><ul><li>{SHORT}</li><li>{SHORT}</li></ul></section><section id="modal-dialogs">
        <h2>Keep dialogs</h2><p>{LONG}</p></section></main><footer>{BLURB}</footer>""",
    "letter": f"""<div class="subscribe-overlay"><p>{BLURB}</p><form><button>Drop</button></form></div>
        <div class="single-post"><h1 class="post-title">Keep title</h1><h3 class="subtitle">{SHORT}</h3>
        <div class="body markup"><p>{LONG}</p><p>{LONG}</p></div></div><div class="comments-page">
        <div class="comment"><p>{CHATTER}</p></div><div class="comment"><p>{CHATTER}</p></div></div>""",
    "agency": f"""<div class="gov-cookie-banner"><p>{BLURB}</p></div><header>{MENU}</header>
        <div class="gov-breadcrumbs">{MENU}</div><main id="main-content"><h1>Keep title</h1><p>{LONG}</p>
        <h2 id="social-care">Keep social care</h2><p>{LONG}</p><div class="gov-related-items">{MENU}</div></main>""",
    "review": f"""<div id="top-nav">{MENU}</div><div id="wrapper"><div id="left-col"><h1>Keep title</h1><p>{LONG}</p>
        <table><tr><td>Keep weight</td><td>Keep 2 kg</td></tr></table><div id="div-gpt-ad-1234">{BLURB}</div>
        <p>{LONG}</p></div><div id="right-rail"><p>{CHATTER}</p>{MENU}</div></div>""",
    "essay": f"""<a href="/">Drop home</a><h1>Keep title</h1><p>{LONG}</p><p>{SHORT}</p><p>{LONG}</p>
        <div class="footnotes"><ol><li>{SHORT}</li></ol></div>""",
    "tutorial": f"""<nav>{MENU}</nav><article><h1>Keep title</h1><p>{LONG}</p><div class="alert alert-info">{SHORT}
        </div><pre><code><span class="comment">Keep this</span></code></pre><p>{LONG}</p></article>""",
    "report": f"""<header><h1>Drop institute</h1>{MENU}</header><article><h2>Keep title</h2><p>{LONG}</p>
        <section id="market-share"><h3>Keep market share</h3><p>{LONG}</p></section><section id="discussion">
        <h3>Keep what it means</h3><p>{LONG}</p></section></article><section id="responses"><p>{CHATTER}</p>
        <p>{CHATTER}</p></section>""",
    "linked title": f"""<nav>{MENU}</nav><article><h1><a href="/post/1">Keep title</a></h1><p>{LONG}</p>
        <h2><a href="#second">Keep second part</a></h2><p>{LONG}</p></article><footer>{BLURB}</footer>""",
    "linked prose": f"""<nav>{MENU}</nav><article><h1>Keep title</h1><p>{LONG}</p><p><a href="/a">{SHORT}</a></p>
        <p>{LONG}</p><p>Keep <a href="/b">{generate_text(20, 2)}</a>.</p></article><footer>{BLURB}</footer>""",
    "named header": f"""<div id="header"><h1>Drop gazette</h1><p>{BLURB}</p></div><div id="main">
        <h2>Keep title</h2><p>{LONG}</p><p>{SHORT}</p></div><div id="footer">{BLURB}</div>""",
    "roles": f"""<div role="banner">{BLURB}</div><div role="search">Drop search this site</div><div role="main">
        <h1>Keep title</h1><p>{LONG}</p><div role="dialog"><p>{CHATTER}</p></div><p>{LONG}</p></div>""",
    "microdata": f"""<div>{MENU}</div><div><h1>Keep title</h1><div itemprop="articleBody"><p>{LONG}</p></div>
        <div itemprop="comment"><p>{CHATTER}</p></div><div itemprop="comment"><p>{CHATTER}</p></div></div>""",
    "labelled regions": f"""<main><h1>Keep title</h1><p>{LONG}</p><div aria-label="Advertisement"><p>{CHATTER}</p>
        </div><p>{LONG}</p><section aria-label="Comments"><p>{CHATTER}</p><p>{CHATTER}</p></section></main>""",
    "components": f"""<div class="css-1"><h1>Keep title</h1><p>{LONG}</p><div data-component="ad-slot"><p>{BLURB}</p>
        </div><p>{LONG}</p><div data-testid="newsletter-signup"><p>{CHATTER}</p></div></div>""",
    "screen readers": f"""<a class="skip-link" href="#a">Drop skip</a><article><h1>Keep title</h1><p>{LONG}
        <span class="sr-only">Drop opens in a new tab</span></p><p class="d-none">{BLURB}</p><p>{LONG}</p></article>""",
    "media": f"""<article><h1>Keep title</h1><p>{LONG}</p><video controls><source src="a.mp4">Drop no video</video>
        <svg><svg><text>Drop</text></svg><text>Drop axis</text></svg><canvas>Drop chart</canvas><p>{LONG}</p>
        <template><template><p>Drop</p></template><p>{BLURB}</p></template></article>""",
    "nested remarks": f"""<nav>{MENU}</nav><article><h1>Keep title</h1><p>{LONG}</p><p>{LONG}</p><section>
        {f"<article><p>Drop reader, <time>3 May</time></p><p>{CHATTER}</p></article>" * 3}</section></article>""",
    "nameless thread": f"""<div>{MENU}</div><main><h1>Keep title</h1><p>{LONG}</p><p>{LONG}</p><div>
        {f'<div class="k7"><div><b>Drop reader</b> 12:04</div><p>{CHATTER}</p></div>' * 4}</div></main>""",
    "german": f"""<div id="navi">{MENU}</div><div id="inhalt"><h1>Keep title</h1><p>{LONG}</p><div class="werbung">
        <p>{BLURB}</p></div><p>{LONG}</p><div><h3>3 Kommentare</h3><p>{CHATTER}</p><p>{CHATTER}</p></div></div>""",
    "spanish": f"""<nav>{MENU}</nav><article><h1>Keep title</h1><p>{LONG}</p><div class="publicidad">{BLURB}</div>
        <p>{LONG}</p><div id="comentarios"><p>{CHATTER}</p><p>{CHATTER}</p></div></article>""",
    "credits": f"""<nav>{MENU}</nav><div class="post"><h1>Keep title</h1><p>{LONG}</p><figure><img src="a.png">
        <figcaption>Keep harbour &copy; Someone</figcaption></figure><p>{LONG} The sign &copy; is older.</p></div>""",
    "quoted": f"""<article><h1>Keep title</h1><p>{LONG}</p><blockquote><p>{SHORT}</p><footer>Keep a poet</footer>
        </blockquote><p>{LONG}</p></article><footer>{BLURB}</footer>""",
    "questions": f"""<header>{MENU}</header><main><h1>Keep title</h1>
        {f"<details><summary>Keep why?</summary><p>{LONG}</p></details>" * 3}</main><footer>{BLURB}</footer>""",
    "data table": f"""<nav>{MENU}</nav><article><h1>Keep title</h1><p>{SHORT}</p><div class="table-wrap"><table>
        <caption>Keep prices</caption><thead><tr><th>Keep year<th>Keep price</thead>
        <tbody>{"<tr><td>Keep 2020<td>Keep 3" * 6}</tbody></table></div></article><footer>{BLURB}</footer>""",
    "wrapped paragraphs": f"""<div>{MENU}</div><div><div><h1>Keep title</h1></div>
        {f'<div class="e1"><div><p>{LONG}</p></div></div><div class="e1"><div><p>{SHORT}</p></div></div>' * 3}</div>
        <div>Drop &copy; 2020</div>""",
    "line breaks": f"""<div id="nav">{MENU}</div><div id="story"><h1>Keep title</h1>{LONG}<br><br>{LONG}
        <div class="ad">{BLURB}</div>{SHORT}<br>{LONG}</div><div id="foot">{BLURB}</div>""",
    "flat thread": f"""<nav>{MENU}</nav><main><article><h1>Keep title</h1><p>{LONG}</p></article>
        <h2>Drop what readers say</h2><p>{CHATTER}</p><p>{CHATTER}</p><p>{CHATTER}</p></main>""",
    "short note": f"""<header><p>{BLURB}</p></header><article><h1>Keep title</h1><p>{SHORT}</p></article>
        <div><h3>Drop about us</h3><p>{CHATTER}</p><p>{CHATTER}</p><p>{CHATTER}</p></div>""",
    "verse": f"""<nav>{MENU}</nav><div class="entry"><h1>Keep title</h1>{"<p>Keep a line of verse</p>" * 8}</div>
        <div class="sidebar"><p>{CHATTER}</p></div>""",
    "title apart": f"""<nav>{MENU}</nav><div class="hero"><h1>Keep title</h1></div><div class="row"><div class="col-8">
        <article><p>{LONG}</p><p>{LONG}</p></article></div><div class="col-4">{MENU}</div></div>""",
    "loose controls": f"""<article><h1>Keep title</h1><p>{LONG}</p><div><label for="m">Drop your address</label>
        <input id="m"><button>Drop join</button></div><p>{LONG}</p></article>""",
    "teaser articles": f"""<main><article><h1>Keep title</h1><p>{LONG}</p><p>{LONG}</p></article><div>
        {f'<article><h2><a href="/n">Drop next</a></h2><p>{CHATTER}</p></article>' * 3}</div></main>""",
    "steps": f"""<nav>{MENU}</nav><article><h1>Keep title</h1><p>{SHORT}</p>
        {f'<div class="step"><h3>Keep step 2</h3><p>{LONG}</p></div>' * 4}</article>""",
    "page builder": f"""<nav>{MENU}</nav><main><div class="builder-widget"><h1>Keep title</h1></div>
        {f'<div class="builder-widget"><div class="builder-widget-container"><p>{LONG}</p></div></div>' * 3}</main>""",
    "inline sharing": f"""<article><h1>Keep title</h1><span class="share-buttons"><a href="/s">Drop share</a></span>
        <p>{LONG}</p><p>{LONG}</p><span class="cookie-notice">{BLURB}</span></article>""",
    "hosted diary": f"""<div class="header-outer"><h1 class="title"><a href="/">Drop diary</a></h1></div>
        <div class="main-outer"><div class="widget Blog"><div class="post hentry"><h3 class="post-title">Keep title</h3>
        <div class="post-body">{LONG}<br>{LONG}</div></div></div></div><div class="column-right">{MENU}</div>""",
}
