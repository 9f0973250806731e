"""Blocks of made-up pages, labelled by hand, from which the extraction of main text learns.

One line a block, in page order, an empty line between pages: 1 for main text,
the open elements around it with their names, its words, and how many of these
are in links.
"""

BLOCKS = """
0 nav>ul>li 1 1
0 nav>ul>li 1 1
0 nav>ul>li 2 2
0 div.ad 9 0
1 article>h1 9 0
1 article>p 80 0
1 article>p 2 0
1 article>p 45 3
0 footer 14 0

0 header>a.logo 2 2
0 nav>a 1 1
0 nav>a 1 1
0 div.cookie-notice>p 24 2
1 main>h1 6 0
1 main>p 3 0
1 main>ul>li 4 0
1 main>ul>li 2 2
1 main>p 120 6
0 main>aside>p 30 0
0 main>aside>h3 2 0
0 main>div.share>a 1 1
1 main>p 5 0
0 main>form>p 12 0
0 footer>p 30 4

0 div#header>h1 3 3
0 div#menu>ul>li 1 1
0 div#menu>ul>li 1 1
0 div#sidebar>h3 2 0
0 div#sidebar>p 40 0
1 div#content>h2 7 0
1 div#content>p 66 1
1 div#content>table>tr>td 1 0
1 div#content>table>tr>td 2 0
1 div#content>blockquote>p 15 0
1 div#content>p 4 4
0 div#content>div.ad-slot 11 0
1 div#content>p 33 0
0 div#comments>h3 2 0
0 div#comments>div.comment>p 70 0
0 div#comments>div.comment>p 6 0
0 div#footer>p 8 2

0 main>section.comments>article>p 55 0
1 main>article>h1 5 0
1 main>article>header>p 4 1
1 main>article>p 51 0
1 main>article>pre 20 0
0 main>article>footer>p 6 2
0 main>section.comments>h2 2 0
0 main>section.comments>article>p 48 0
0 main>section.comments>article>p 3 0
0 main>section.comments>form>p 9 0
0 aside>article>h3 6 6
0 aside>article>p 22 0

0 p 4 4
0 p 1 1
0 p 2 2
1 h1 8 0
1 p 70 2
1 p 42 0
1 p 12 0
1 p 58 5
0 p 5 5
0 p 4 3
0 p 3 3

0 div>a 1 1
0 div>a 2 2
0 div 3 3
1 div>h2 6 0
1 div 150 3
1 div 9 0
1 div 90 0
0 div 6 6
0 div 7 6
0 div 2 2

0 td 1 1
0 td 2 2
0 td 1 1
1 td>h1 5 0
1 td>p 95 4
1 td>p 38 0
1 td>p 20 1
0 td 3 3
0 td 10 8

0 form>div.nav>a 1 1
0 form>div.nav>a 1 1
1 form>div#main>h1 4 0
1 form>div#main>p 75 0
1 form>div#main>p 7 0
0 form>div.footer>p 12 0

0 form>p 8 0
0 form>label 2 0
0 form>p 20 1
1 h1 5 0
1 p 64 0
1 p 37 2
0 form>label 3 0
0 form>p 16 0

0 div.banner>p 10 0
0 div.popup>p 35 0
0 div.newsletter>p 28 0
1 p 52 0
1 p 88 3
1 p 30 0
0 div.related>p 18 9
0 div.related>p 25 0
0 div.disclaimer>p 60 0

1 p 34 0

1 p 60 1
1 p 44 0

1 h1 3 0
1 p 5 0
1 p 8 0

0 nav>li 1 1
0 nav>li 1 1
0 div.promo 5 0
1 article>h1 3 0
1 article>p 4 0
0 footer 20 0

0 nav>li 3 3
0 div.advert 40 0
1 article>h1 12 0
1 article>p 400 0
0 footer 9 0

0 div>a 1 1
0 div>a 1 1
0 div>a 2 2
1 div 140 2
1 div 60 0
0 div>a 2 2
0 div>a 4 4

0 li 1 1
0 li 2 2
1 p 90 0
1 p 3 0
1 p 25 1
0 p 5 5

0 nav>li 2 2
1 main>p 5 5
1 main>p 60 1
1 main>ul>li 3 3
1 main>ul>li 2 2
1 main>p 30 0
0 main>div.related>li 6 6
0 footer 12 6
"""
