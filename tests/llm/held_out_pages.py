"""Handwritten pages held out for evaluation only. Move a page to `handwritten_pages` once it informs a change.

All sites and texts are synthetic. Main content blocks start with "Keep" and boilerplate blocks with "Drop".
"""

from tests.llm.handwritten_pages import BLURB, CHATTER, LONG, MENU, SHORT

HELD_OUT_PAGES = {
    "town hall": f"""<div id="skip"><a href="#c">Drop skip</a></div><div id="kopf">{MENU}</div><div id="mitte">
        <h1>Keep title</h1><p><b>{SHORT}</b></p><p>{LONG}</p><address>Keep 1 Main Street</address></div>
        <div id="fuss"><a href="/i">Drop imprint</a></div>""",
    "wire story": f"""<header>{MENU}</header><main><div class="Page-lead"><h1>Keep title</h1></div>
        <div class="RichTextStoryBody"><p>{LONG}</p><div class="Advertisement"><span>Drop advert</span></div>
        <p>{SHORT}</p><p>{LONG}</p></div><div class="PageList"><h2>Drop latest</h2>{MENU}</div></main>""",
    "interview": f"""<nav>{MENU}</nav><article><h1>Keep title</h1>
        {f"<div><p><b>Keep host</b></p><p>{SHORT}</p></div><div><p><b>Keep guest</b></p><p>{LONG}</p></div>" * 3}
        </article><div class="site-info">Drop &copy; 2021</div>""",
    "live report": f"""<nav>{MENU}</nav><main><h1>Keep title</h1><p>{SHORT}</p>
        {f"<article><h2>Keep update</h2><p>{LONG}</p></article>" * 4}</main><footer>{MENU}</footer>""",
    "function reference": f"""<nav class="wy-nav-side">{MENU}</nav><section class="wy-nav-content-wrap">
        <div role="main"><h1>Keep parse</h1><p>{SHORT}</p><dl><dt>Keep text</dt><dd><p>{LONG}</p></dd>
        <dt>Keep strict</dt><dd><p>{SHORT}</p></dd></dl></div><footer><a href="/n">Drop next</a></footer></section>""",
    "paywall": f"""<header>{MENU}</header><article><h1>Keep title</h1><p>{LONG}</p><p>{LONG}</p>
        <div class="paywall"><h3>Drop read on</h3><p>{BLURB}</p><a href="/join">Drop join</a></div></article>""",
    "content system": f"""<div class="region region-header">{MENU}</div><div class="node node-article">
        <h1 class="page-title">Keep title</h1><div class="field field-name-body"><div class="field-items">
        <div class="field-item"><p>{LONG}</p><p>{LONG}</p></div></div></div><div class="comment-wrapper">
        <h2>Drop 2 opinions</h2><p>{CHATTER}</p></div></div><div class="region region-sidebar-first">{BLURB}</div>""",
    "home page of old": f"""<center><font size="2"><a href="/">Drop home</a> | <a href="/l">Drop links</a></font>
        </center><hr><h2>Keep title</h2><font face="serif">{LONG}<p>{LONG}<p>{SHORT}</font><hr>
        <address>Drop &copy; 1998 webmaster</address>""",
    "gallery": f"""<nav>{MENU}</nav><article><h1>Keep title</h1><p>{LONG}</p>
        {f'<figure><img src="a.jpg"><figcaption>{SHORT}</figcaption></figure>' * 5}</article><aside>{BLURB}</aside>""",
    "ranking": f"""<div class="navbar">{MENU}</div><div class="container"><h1>Keep ten best</h1><p>{LONG}</p><ol>
        {f'<li><h2><a href="/p">Keep product</a></h2><p>{LONG}</p></li>' * 3}</ol></div>
        <div class="cookie-bar">{BLURB}</div>""",
    "guest book": f"""<div id="menu">{MENU}</div><div id="text"><h1>Keep title</h1><p>{LONG}</p><p>{LONG}</p></div>
        <ul id="voices">{f"<li><p>Drop Sam wrote:</p><p>{CHATTER}</p></li>" * 5}</ul>""",
    "overlay": f"""<div id="root"><div class="sc-a1"><p>{CHATTER}</p><button>Drop accept</button></div>
        <div class="sc-b2">{MENU}</div><main><h1>Keep title</h1><p>{LONG}</p><p>{LONG}</p></main></div>""",
    "sources": f"""<header>{MENU}</header><article><h1>Keep title</h1><p>{LONG}</p><h2>Keep sources</h2><ol>
        {'<li>Keep Doe, 2019. <a href="/s">A long study of several things</a></li>' * 4}</ol></article>""",
    "previous and next": f"""<nav>{MENU}</nav><div class="post"><h1>Keep title</h1><p>{LONG}</p><p>{LONG}</p>
        <div class="prev-next"><a href="/1">Drop older story</a> <a href="/3">Drop newer story</a></div></div>""",
    "columns": f"""<header>{MENU}</header><div class="grid"><h1>Keep title</h1><div class="half"><p>{LONG}</p>
        <p>{LONG}</p></div><div class="half"><p>{LONG}</p><p>{SHORT}</p></div></div><footer>{BLURB}</footer>""",
}
