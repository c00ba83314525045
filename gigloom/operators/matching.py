"""Bringing gigs, skills and students together: whom to invite, and which skills a text names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigloom.operators.metrics import freelancer_scores

Tables = Mapping[str, DataFrame]

# Sets of up to this many skills are matched through their subsets, wider ones skill by skill.
NARROW_SET = 8


def _skill_sets(links: DataFrame, t: Tables, key: str) -> DataFrame:
    """The sorted known skills of each gig or user."""
    known = links.join(t["skills"].select("skill_id"), "skill_id", "left_semi")
    return known.groupBy(key).agg(F.array_sort(F.collect_set("skill_id")).alias("skill_set"))


def _subsets(skills: Column) -> Column:
    """Every non-empty subset of a sorted array, itself sorted."""
    grow = lambda sets, s: F.concat(sets, F.transform(sets, lambda x: F.concat(x, F.array(s))))
    return F.filter(F.aggregate(skills, F.array(F.array().cast("array<bigint>")), grow), lambda x: F.size(x) > 0)


def _best_first() -> list[Column]:
    return [F.desc("average_rating"), F.desc("completed_gigs"), F.asc("user_id")]


def match_freelancers(t: Tables, k: int = 5) -> DataFrame:
    """For every open gig, the ``k`` students to invite: gig_id, place, user_id, matched_skills, needed_skills.

    Students who offer more of the needed skills come first, then those with the better
    rating, more completed gigs and the smaller id.  The client and everyone who has bid
    are left out.

    Pairing each gig with all students that share a skill would grow with the product of
    both.  Instead, students are ranked once per subset of their skills, and a gig reads
    from the list of each subset of its own only as many places as it can need: k and one
    for everyone it leaves out.  Lists are cut into runs of doubling length, so a gig
    with many bids reads far and the others don't.
    """
    gigs = t["gigs"].where(F.col("status") == "Open").select("gig_id", "client_id")
    needs = _skill_sets(t["gig_skill_required"].join(gigs, "gig_id", "left_semi"), t, "gig_id")
    left_out = t["bids"].select("gig_id", F.col("freelancer_id").alias("user_id")).join(gigs, "gig_id", "left_semi").unionByName(
        gigs.select("gig_id", F.col("client_id").alias("user_id"))).distinct()
    needs = needs.join(left_out.groupBy("gig_id").agg(F.count("*").alias("reach")), "gig_id").withColumn("reach", F.col("reach") + k)
    students = freelancer_scores(t).select("user_id", "average_rating", "completed_gigs").join(
        _skill_sets(t["user_skills"], t, "user_id"), "user_id")

    narrow = F.size("skill_set") <= NARROW_SET
    farthest = needs.agg(F.max("reach")).first()[0] or 0
    lists = students.where(narrow).select("user_id", "average_rating", "completed_gigs", F.explode(_subsets(F.col("skill_set"))).alias("subset"))
    place = F.row_number().over(Window.partitionBy("subset").orderBy(*_best_first()))
    lists = lists.withColumn("place", place).where(F.col("place") <= farthest).withColumn("run", F.floor(F.log2("place")).cast("int"))
    asked = needs.where(narrow).select("gig_id", "reach", F.explode(_subsets(F.col("skill_set"))).alias("subset")).withColumn(
        "run", F.explode(F.sequence(F.lit(0), F.floor(F.log2("reach")).cast("int"))))
    found = asked.join(lists, ["subset", "run"]).where("place <= reach").select(
        "gig_id", "user_id", "average_rating", "completed_gigs", F.size("subset").alias("matched_skills"))

    both = lambda gig_side, student_side: gig_side.select("gig_id", F.explode("skill_set").alias("skill_id")).join(
        student_side.select("user_id", "average_rating", "completed_gigs", F.explode("skill_set").alias("skill_id")), "skill_id").groupBy(
        "gig_id", "user_id", "average_rating", "completed_gigs").agg(F.count("*").cast("int").alias("matched_skills"))
    found = found.unionByName(both(needs.where(~narrow), students)).unionByName(both(needs.where(narrow), students.where(~narrow)))

    found = found.join(left_out, ["gig_id", "user_id"], "left_anti").groupBy("gig_id", "user_id", "average_rating", "completed_gigs").agg(
        F.max("matched_skills").alias("matched_skills"))
    order = Window.partitionBy("gig_id").orderBy(F.desc("matched_skills"), *_best_first())
    best = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)
    return best.join(needs.select("gig_id", F.size("skill_set").alias("needed_skills")), "gig_id").select(
        "gig_id", F.col("place").cast("int").alias("place"), "user_id", "matched_skills", "needed_skills")


def _words(text: Column) -> Column:
    """The runs of letters and digits in a text, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]++"), F.lit(0)), F.lower)


def suggest_gig_skills(t: Tables) -> DataFrame:
    """Skills that a gig's title or description names but the gig doesn't require: gig_id, skill_id, mentions.

    A name is matched word by word, whatever the case and punctuation.  Each run of as
    many words as some skill name has is looked up in the catalog at once, so no gig is
    compared with every skill.
    """
    skills = t["skills"].select("skill_id", _words(F.col("skill_name")).alias("words")).where(F.size("words") > 0)
    names = skills.select("skill_id", F.array_join("words", " ").alias("name"))
    lengths = skills.agg(F.collect_set(F.size("words"))).scalar()

    def runs(words: Column) -> Column:
        starts = lambda n: F.when(F.size(words) >= n, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.flatten(F.transform(F.col("lengths"), lambda n: F.transform(starts(n), lambda i: F.array_join(F.slice(words, i, n), " "))))

    texts = t["gigs"].select("gig_id", lengths.alias("lengths"), F.explode(F.array("title", "description")).alias("text"))
    texts = texts.select("gig_id", "lengths", _words(F.col("text")).alias("words"))
    mentioned = texts.select("gig_id", F.explode(runs(F.col("words"))).alias("name")).join(names.select("name").distinct(), "name")
    mentioned = mentioned.groupBy("gig_id", "name").agg(F.count("*").alias("mentions"))
    required = t["gig_skill_required"].join(names, "skill_id").select("gig_id", "name")
    return mentioned.join(required, ["gig_id", "name"], "left_anti").join(names, "name").select("gig_id", "skill_id", "mentions")


MATCHED_FREELANCERS_SQL = """WITH needs AS (
  SELECT DISTINCT r.gig_id, r.skill_id FROM gig_skill_required r JOIN gigs g USING (gig_id) JOIN skills s USING (skill_id) WHERE g.status = 'Open'),
ratings AS (SELECT reviewee_id AS user_id, ((200 * sum(rating) + count(*)) // (2 * count(*))) AS average FROM reviews GROUP BY ALL),
done AS (SELECT b.freelancer_id AS user_id, count(DISTINCT b.gig_id) AS completed FROM bids b JOIN gigs g USING (gig_id)
  WHERE b.status = 'Accepted' AND g.status = 'Completed' GROUP BY ALL),
pairs AS (SELECT n.gig_id, o.user_id, count(*) AS matched FROM needs n JOIN (SELECT DISTINCT * FROM user_skills) o USING (skill_id) GROUP BY ALL),
placed AS (SELECT p.gig_id, row_number() OVER (PARTITION BY p.gig_id
    ORDER BY matched DESC, coalesce(average, 0) DESC, coalesce(completed, 0) DESC, p.user_id)::INTEGER AS place, p.user_id, matched::INTEGER AS matched_skills
  FROM pairs p JOIN users u USING (user_id) JOIN gigs g USING (gig_id) LEFT JOIN ratings USING (user_id) LEFT JOIN done USING (user_id)
  WHERE u.role_flag = 'student' AND g.client_id <> p.user_id
    AND NOT EXISTS (SELECT 1 FROM bids b WHERE b.gig_id = p.gig_id AND b.freelancer_id = p.user_id))
SELECT gig_id, place, user_id, matched_skills, (SELECT count(*) FROM needs n WHERE n.gig_id = placed.gig_id)::INTEGER AS needed_skills
FROM placed WHERE place <= 5"""
