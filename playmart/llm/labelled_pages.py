"""A small table of labelled page layouts, made up to train the choice of main text.

``{+9}`` stands for nine words of an article and ``{-9}`` for nine words of
anything else, so every block carries its own label.
"""

LABELLED_PAGES = [
    # Articles marked as such, between menus, adverts and footers.
    "<nav><ul><li><a>{-1}</a></li><li><a>{-2}</a></li></ul></nav><div class=ad>{-7}</div>"
    "<article><h1>{+9}</h1><p>{+60}</p><p>{+1}</p><p>{+25}</p></article><footer>{-8}</footer>",
    "<header><a>{-2}</a></header><main><h1>{+1}</h1><p>{+2}</p><p>{+120}</p><p>{+3}</p></main><footer>{-30}</footer>",
    "<nav><a>{-1}</a></nav><article><h1>{+4}</h1></article><footer>{-12}</footer>",
    "<div class=ad>{-40}</div><article><p>{+1}</p></article><div class=ad>{-60}</div>",
    "<article><h1>{+6}</h1><p>{+45}<a>{+3}</a></p><aside>{-50}</aside><p>{+18}</p>"
    "<ul><li><a>{-5}</a></li><li><a>{-7}</a></li><li><a>{-6}</a></li></ul></article>",
    "<article><header><h1>{+7}</h1><p>{+12}</p></header><p>{+80}</p><p>{+5}<a>{+4}</a></p><p>{+33}</p>"
    "<section class=comments><p>{-40}</p><p>{-3}</p><p>{-90}</p></section></article>",
    "<div class=cookie-notice><p>{-35}</p></div><article><p>{+15}</p><div class=newsletter><p>{-20}</p></div>"
    "<blockquote>{+22}</blockquote><table><tr><td>{+2}</td><td>{+1}</td></tr></table></article>",
    "<form><p>{-25}</p></form><main><p>{+10}</p><p>{+200}</p></main><aside><h2>{-3}</h2><p>{-70}</p></aside>",
    # Pages without telling marks: long blocks with few links are the text.
    "<div><a>{-1}</a></div><div><a>{-2}</a></div><div><a>{-1}</a></div><h1>{+8}</h1><p>{+55}</p><p>{+70}</p>"
    "<p>{+12}</p><p>{+48}</p><div>{-6}</div><div><a>{-3}</a></div>",
    "<table><tr><td><a>{-2}</a></td><td><a>{-1}</a></td></tr></table><div>{+90}</div><div>{+35}</div>"
    "<div>{+110}</div><div>{-4}</div>",
    "<div>{-3}</div><div><a>{-4}</a></div><p>{+40}<a>{+2}</a></p><p>{+14}</p><p>{+65}<a>{+5}</a></p>"
    "<div><a>{-6}</a></div><div><a>{-8}</a></div><div>{-5}</div>",
    "<p><a>{-12}</a></p><p><a>{-15}</a></p><p><a>{-11}</a></p><p>{+30}</p><p>{+28}</p><p><a>{-14}</a></p>",
    "<div>{-2}</div><div>{-3}</div><div>{-2}</div><div>{-4}</div>",
    "<h2>{+5}</h2><p>{+75}</p><h2>{+4}</h2><p>{+50}</p><p>{+20}</p><div><a>{-2}</a>{-1}</div><div><a>{-2}</a></div>",
    "<div>{-2}</div><h1>{+9}</h1><div>{-4}</div><p>{+44}</p><p>{+16}</p><p>{+51}</p><div>{-9}</div><div>{-3}</div>",
    "<div>{-4}</div><div>{-1}</div><div>{-3}</div><div>{+64}</div><div>{+17}</div><div>{+80}</div><div>{-5}</div>",
    "<div>{-1}</div><div>{-5}</div><p>{+37}</p><p>{+29}</p><div>{-6}</div><div><a>{-7}</a></div><div><a>{-4}</a></div>",
]
