"""Block or allow web addresses: by rules first, else by a model of their characters.

The model is a logistic regression on hashed runs of characters of host and
path, trained from a small table of labelled addresses.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.llm.tables import positional
from clickrank.sources.tables import read_table

# Verdict and address; a rule holds for the host, its subdomains and all longer paths.
RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]

# Addresses to start from, invented for training: gambling, pills, quick money,
# advertising, tracking, link spam, phishing, cracked software, counterfeits and
# coin schemes on one side, ordinary sites on the other.
BLOCKED = """
casino.test/play casino-club.test/slots my-casino.test/win win-big-casino.test/bonus online-casino.test/roulette
free-bets.test/today bets.test/odds sports-bets.test/live best-bets.test/tips poker-win.test/join jackpot-win.test/spin
cheap-pills.test/buy pills.test/order diet-pills.test/sale cheap-meds.test/shop cheap-viagra.test/offer pills-online.test/rx
ads.test/click ads-server.test/banner m.ads-net.test/pop track.test/pixel click-track.test/id ad-track.test/beacon
free-money.test/now get-rich.test/fast free-prize.test/claim cheap-loans.test/apply xxx-video.test/watch adult-cams.test/live
link-farm.test/add backlinks.test/order seo-links.test/buy www.link-exchange.test/join spam-blog.test/en/301.html linkspam.test/page
www.spam-links.test/add seo-spam.test/post paid-links.test/add web-spam.test/de/19 farm-of-links.test/submit m.backlink-seo.test/pack
content-farm.test/articles www.click-farm.test/order article-farm.test/post comment-spam.test/tool forum-spam.test/post spam-pages.test/list
spam-network.test/join www.guestbook-spam.test/add blog-farm.test/links
login-verify.test/account verify-account.test/confirm bank-login-update.test/secure password-alert.test/reset secure-signin.test/login
crack-download.test/setup serial-keygen.test/get free-codec.test/install warez.test/download cracked-software.test/get
replica-watches.test/sale fake-bags.test/buy replica-shoes.test/buy designer-replica.test/outlet
double-bitcoin.test/invest crypto-giveaways.test/claim bitcoin-bot.test/start crypto-profit.test/join
""".split()
ALLOWED = """
www.library.test/en/catalogue blog.gardening.test/2021/roses news.city.test/de/1234 www.university.test/research/papers
museum.test/fr/exhibitions/12 weather.test/en/today.html recipes.test/es/soup.html m.history.test/en/4312 docs.python.test/tutorial
www.railway.test/timetable forum.cycling.test/thread/881 blog.mathematics.test/proofs en.encyclopedia.test/article/river
school.test/lessons/7 hospital.test/departments theatre.test/fr/programme www.parliament.test/debates science.test/en/physics
books.test/reviews/55 music.test/de/concerts www.thestreet.test/en/902 m.nation.test/es/3310 other.test/en/1701.html
birds.test/species/heron maps.test/fr/5210 www.astronomy.test/en/stars letters.test/1890 painting.test/en/artists
blog.kitchen.test/bread www.ocean.test/de/tides things.test/en/77 theory.test/fr/2045 mountains.test/routes handmade.test/wool
dairy-farm.test/en/cheese www.farmhouse.test/de/31 city-link.test/buses linking-words.test/en/grammar accounting.test/fr/courses
www.login-help.library.test/en/2 watches-museum.test/de/8 downloads.archive.test/en/maps coins.test/en/roman cryptography.test/papers
www.shoes-history.test/fr/16 bank-holidays.test/en/2024 m.farmers.test/es/14 www.spanish.test/en/lessons
www.bridges.test/en/7120 m.anthem.test/fr/448 thunder.test/de/9034.html blog.nations.test/es/126 www.thermal.test/en/5518 station.test/fr/73
the-herald.test/en/6602 www.leather.test/de/215 m.weathervane.test/en/39.html another.test/es/8107 blog.orchard.test/fr/954 www.harbour.test/en/61
translation.test/de/3306 m.theatre.test/en/8840 www.feather.test/es/502 education.test/fr/17.html blog.mother.test/en/2291 www.lantern.test/de/690
river.test/en/4075 m.stone.test/fr/8213 www.pension.test/es/348 gathering.test/en/96 blog.heritage.test/de/5127 www.athletics.test/en/733.html
""".split()
FEATURES = 1 << 14
RUNS = (3, 4, 5)


def host(url: str = "url") -> Column:
    """The part after the first ``://`` up to the path, A-Z lowered; empty without one."""
    found = F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: str = "url") -> Column:
    """The part after the host up to the query or fragment; empty without ``://``."""
    return F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: list[tuple[str, str]], host: str, path: str) -> Column:
    """The longest rule (verdict, address) that fits, or null."""

    def fits(address: str) -> Column:
        own, slash, rest = address.partition("/")
        return F.concat(F.lit("."), F.col(host)).endswith("." + own) & F.col(path).startswith(slash + rest)

    longest = sorted(rules, key=lambda r: -len(r[1]))
    return F.coalesce(*(F.when(fits(a), F.struct(F.lit(v).alias("verdict"), F.lit(a).alias("address"))) for v, a in longest), F.lit(None))


def _features(addresses: DataFrame) -> DataFrame:
    """Hashed runs of characters of the column ``address``."""
    around = F.concat(F.lit("^"), "address", F.lit("$"))
    runs = F.concat(*(F.regexp_extract_all(around, F.lit(f"(?s)(?=(.{{{n}}}))"), 1) for n in RUNS))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="runs", outputCol="features").transform(addresses.withColumn("runs", runs))


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the model on a small table of ``address`` (host and path) and ``blocked`` (0 or 1)."""
    known = _features(labelled.where("address is not null and blocked is not null").withColumn("blocked", F.col("blocked").cast("double")).coalesce(1))
    return LogisticRegression(labelCol="blocked", maxIter=30, regParam=0.01, standardization=False).fit(known.select("features", "blocked"))


def starter_labels(spark: SparkSession) -> DataFrame:
    """Each address and the start page of its host, so that the host weighs more than the path."""
    labelled = [(a, 1) for a in BLOCKED] + [(a, 0) for a in ALLOWED]
    return spark.createDataFrame(labelled + [(a.partition("/")[0] + "/", blocked) for a, blocked in labelled], "address string, blocked int")


def judge(pages: DataFrame, model: LogisticRegressionModel, rules: list[tuple[str, str]], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``blocked_score``, replacing columns of these names.

    The longest rule that fits decides; without one, the model does, and
    blocks at a score of 0.5 or more.  An address that is null or has no host
    is judged like an empty one.
    """
    new = ["host", "path", "rule", "verdict", "blocked_score"]
    plain, names, old = positional(pages.drop(*new))
    parts = plain.withColumns({"host": host(names[url]), "path": path(names[url])}).withColumn("address", F.concat("host", "path"))
    scored = parts.withColumn("fit", matching_rule(rules, "host", "path")) if rules else parts.withColumn("fit", F.lit(None).cast("struct<verdict:string,address:string>"))
    scored = model.transform(_features(scored)).withColumn("blocked_score", vector_to_array("probability")[1])
    own = F.when(F.col("blocked_score") >= 0.5, "block").otherwise("allow")
    return scored.select(*old, "host", "path", F.col("fit.address").alias("rule"), F.coalesce("fit.verdict", own).alias("verdict"), "blocked_score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, whether its address is blocked and by which rule."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge(pages, train(starter_labels(spark)), RULES).drop("url")
