"""Small invented pages whose main content is marked, to learn from how pages are built.

Elements with ``data-main`` hold the article; those with ``data-other`` inside
them do not belong to it.  ``{prose}`` and ``{bits}`` stand for running text and
for the short phrases of menus, boxes and notices.
"""

PROSE = (
    "The river had been rising since the morning and by noon the lower road was under water, so the people of "
    "the village carried what they could to the old mill on the hill and waited there for the rain to end."
)
BITS = "More from us today"
LINKS = "".join(f'<li><a href="/{w}">{w}</a></li>' for w in ("Home", "News", "Travel", "Contact", "About"))

_OUTLINES = (
    """<body><header class="site-header banner"><div class="logo">{bits}</div><nav class="menu navbar">{links}</nav></header>
    <main data-main><h1>{bits}</h1><p>{prose}</p><p>{prose} <a href="/a">{bits}</a></p>
    <div class="share social" data-other>{bits}</div></main>
    <aside class="sidebar widget">{links}{bits}</aside><footer class="site-footer copyright">{bits}</footer></body>""",
    """<body><div id="cookie-consent" class="notice popup">{bits} {bits}</div><div class="topbar navigation">{links}</div>
    <div id="content" data-main><h2>{bits}</h2><p>{prose}</p><blockquote>{prose}</blockquote><ul><li>{prose}</li></ul>
    <div class="ad ads advert advertisement sponsor sponsored" data-other>{bits} {bits}</div><p>{prose}</p></div>
    <div id="comments" class="comment replies reply discussion">{bits}<p class="comment">{prose}</p></div>
    <div class="footer legal">{bits}</div></body>""",
    """<body><div class="breadcrumb breadcrumbs">{links}</div><article class="post entry" data-main><h1>{bits}</h1>
    <p>{prose}</p><form class="newsletter subscribe signup" data-other>{bits} <label>{bits}</label></form><p>{prose}</p>
    <table><tr><td>{prose}</td></tr></table></article><section class="related recommended promo">{links}{bits}</section>
    <section class="comments disqus"><div class="comment">{prose}</div></section><footer>{bits}</footer></body>""",
    """<body><div class="alert warning banner">{bits}</div><ul class="menu">{links}</ul><div class="page"><div class="text" data-main>
    <p>{prose}</p><h3>{bits}</h3><p>{prose}</p><p>{prose}</p></div><div class="sidebar"><div class="widget">{bits}</div>
    <form class="search login">{bits}</form></div></div><div class="pagination pager">{links}</div>
    <div role="contentinfo" class="footer">{bits}</div><div class="modal overlay popup">{bits}</div></body>""",
    """<body><nav role="navigation">{links}</nav><aside role="complementary">{bits}</aside><div class="notification cookies gdpr">{bits}</div>
    <section data-main><p>{prose}</p><p>{prose}</p><pre>{prose}</pre></section><div class="feedback responses">{prose}</div>
    <div role="banner">{bits}</div><div class="promotion commercial teaser">{bits}</div><form>{bits}</form></body>""",
    """<body class="has-sidebar"><div id="page" class="site wrapper container"><header class="site-header">{links}</header>
    <div class="site-content layout"><div data-main><h1>{bits}</h1><p>{prose}</p><p>{prose}</p></div>
    <div class="sidebar">{links}{bits}</div></div><footer class="site-footer">{bits}</footer></div></body>""",
)

PAGES = tuple(outline.format(prose=PROSE, bits=BITS, links=LINKS) for outline in _OUTLINES)
