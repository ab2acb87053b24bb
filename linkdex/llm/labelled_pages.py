"""Made-up pages whose text blocks are labelled, to learn main text from.

A line that begins with '+' holds one block of the main text, one with '-' a
block of something else; other lines are markup around them.
"""

PAGES = [
    """
<header><div>
- <a href="/">The Daily Example</a>
- <p>All the news that fits</p>
</div></header><nav><ul>
- <li><a href="/world">World</a>
- <li><a href="/sport">Sport</a>
- <li><a href="/weather">Weather and traffic today</a>
</ul></nav>
- <div class="ad">Buy two lamps and get the third one free, this week only, in all our shops and online.</div>
<article>
+ <h1>Bridge reopens after ten years</h1>
+ <p>The old bridge over the river was opened to walkers on Sunday, ten years after the flood that had closed it.</p>
+ <p>It rained.</p>
+ <p>Hundreds came anyway, many of them with children who had never crossed the river on foot, and a band played until dusk.</p>
+ <h2>What comes next</h2>
+ <p>Cars have to wait until <a href="/spring">spring</a>.</p>
+ <p><a href="/report">The full report</a></p>
+ <blockquote>We never gave up.</blockquote>
+ <p>The mayor said that the repair had cost less than planned, and that the rest would be spent on the paths along the bank.</p>
<aside>
- <p>The river has flooded the lower town four times in the last century, most recently ten years ago in March.</p>
</aside><section class="comments">
- <h3>Comments</h3>
- <p>I was there on Sunday with my whole family, and I have to say that the band was the best part of the day.</p>
- <article><p>Me too!</p></article>
</section></article><footer>
- <p>Copyright The Daily Example. All rights reserved. No part of this page may be copied without leave of the publisher.</p>
- <a href="/contact">Contact</a>
</footer>
""",
    """
<div>
- <a href="/">Home</a>
</div><div>
- <a href="/shop">Shop</a>
</div><div>
- <a href="/about">About us</a>
</div>
+ <h1>How to grow beans in a small garden</h1>
+ <p>Beans need little room if they can climb, so even a narrow bed along a wall will feed a family through the summer.</p>
+ <p>Sow them in May, when the soil is warm, two fingers deep and a hand apart, and water them well in the first two weeks.</p>
+ <p>Be patient.</p>
+ <p>In cold years nothing shows for three weeks, and then the whole row comes up in a single night, as if it had been agreed.</p>
+ <h2>Poles</h2>
+ <p>Tie three poles together at the top. The plants find their way up alone, but a string helps them over the first stretch.</p>
+ <p>Pick often: the more beans you take, the more the plant will bear, right until the first cold nights of the autumn.</p>
<div>
- <a href="/peas">Growing peas</a>
</div><div>
- <a href="/carrots">Growing carrots in pots and boxes on a sunny balcony</a>
</div><div>
- <a href="/leeks">Leeks</a>
</div>
- <div>Written in May</div>
- <div><a href="/privacy">Privacy</a> <a href="/terms">Terms</a></div>
""",
    """
- <div class="cookie-notice">We use cookies to make this site work and to learn how it is used. Choose which ones you allow before you read on.</div>
<main>
+ <h1>Minutes of the meeting</h1>
+ <p>Present: all.</p>
+ <ul><li>The roof has to be mended before winter.</li>
+ <li>Anna asks three firms for a price.</li>
+ <li>Next meeting in June.</li></ul>
+ <table><tr><td>Roof</td>
+ <td>4,000</td></tr></table>
<div class="sidebar">
- <p>Members can borrow the hall for their own parties at half the price that is asked of guests from other towns.</p>
</div><form>
- <label>Your name</label>
- <p>Leave your address here if you would like us to send you the minutes of every meeting by mail.</p>
</form></main><div>
- <a href="/may">Minutes of May</a>
</div><div>
- <a href="/april">Minutes of April</a>
</div><div>
- <a href="/march">Minutes of March</a>
</div>
""",
    """
- <div id="menu">Start</div>
<div class="content">
+ <p>My grandmother kept her recipes in a tin box, on cards that smelled of cinnamon, and she never let anyone copy them.</p>
+ <p>When she died, the box came to me. Half of the cards were blank. She had known the rest by heart, and so it was lost.</p>
+ <p>What a pity!</p>
+ <p>I have tried to bake her plum cake from memory ever since, and every autumn my family tells me kindly that it is close.</p>
</div><form>
- <p>Sign in to save this story, to follow its author and to get a letter once a week with the stories that others liked.</p>
- <p>Password</p>
</form><div>
- <a href="/1">1</a>
</div><div>
- <a href="/2">2</a>
</div>
- <div>Powered by our own engine</div>
""",
    """
<article>
+ <h1>Snow</h1>
+ <p>It snows.</p>
+ <p>Roads are closed.</p>
+ <p>Stay at home.</p>
</article>
""",
    """
+ <p>The ferry leaves at noon and takes two hours to the island, where a bus waits for those who want to go on to the light.</p>
+ <p>Bring water, as there is none to buy on the way, and a coat even in summer, because the wind on the cliffs is strong.</p>
""",
    """
<nav>
- <a href="/">Home</a>
</nav><article>
+ <p>Yes.</p>
+ <p><a href="/study">The study</a></p>
- <div class="ad-slot">Sleep better on our new beds, which come with a pillow for free.</div>
+ <p>No.</p>
+ <p>See also <a href="/other">the other study on this</a></p>
+ <p>Perhaps the next one will tell.</p>
</article>
""",
    """
<main>
+ <h1>Opening hours</h1>
+ <p>Monday: nine to five</p>
+ <p>Sunday: closed</p>
</main>
- <div>Best viewed on a large screen</div>
""",
    """
<nav>
- <a href="/">Home</a>
- <p>You are here</p>
</nav><footer>
- <p>Made by two friends in a small town by the sea.</p>
</footer>
""",
    """
<main>
+ <p>Gone fishing.</p>
</main>
""",
    """
<article>
+ <h1>Lost cat</h1>
</article>
""",
    """
<nav>
- <a href="/">Home</a>
</nav><main>
+ <h1>Recipe</h1>
+ <p>Salt</p>
+ <p>Two eggs and a spoon of flour for each guest who has said that they are coming to dinner</p>
</main><form>
- <p>Rate this recipe</p>
</form>
""",
    """
<article>
+ <h1>Court rules on the old mill</h1>
+ <p>The mill may be pulled down.</p>
+ <p><a href="/ruling">Ruling</a></p>
</article>
""",
    """
<main>
+ <h1><a href="/walk">A walk along the coast</a></h1>
+ <p><a href="/start">Start</a></p>
+ <p>The path begins behind the church and climbs to the cliffs, from where you can see the lighthouse on a clear day.</p>
+ <p><a href="/map">Map of the whole walk with all its inns</a></p>
</main><footer>
- <p>Walks and more</p>
</footer>
""",
]
