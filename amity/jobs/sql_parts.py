"""Shared pieces of the reference SQL (DuckDB dialect) that state what the queries return.

The reference SQL runs over the input tables registered as views under their
own names (``friend_lists``, ``profiles``, ``held_out_links``).  It is written
independently of the Spark plans -- self-joins instead of array expansion,
set logic instead of windows where possible -- so that agreement means the
plans compute the stated result.
"""

SLOT_COUNTS = "[" + ", ".join(
    f"count(*) FILTER (WHERE slot = {i})" for i in range(20)
) + "]::BIGINT[]"

# Clean graph, mining members, kept hub groups, member pairs and candidates.
GRAPH = f"""
lists AS (SELECT user_id, any_value(friends) AS friends FROM friend_lists GROUP BY user_id),
raw_entries AS (SELECT user_id, unnest(friends) AS e FROM lists),
clean_edges AS (
  SELECT user_id, e.friend_id AS friend_id, max(coalesce(e.mask, 0))::BIGINT AS mask
  FROM raw_entries WHERE e.friend_id <> user_id GROUP BY 1, 2),
degrees AS (
  SELECT l.user_id, count(c.friend_id)::BIGINT AS degree
  FROM lists l LEFT JOIN clean_edges c USING (user_id) GROUP BY 1),
core AS (SELECT user_id FROM lists),
members AS (
  SELECT c.user_id, c.friend_id, c.mask,
         (CASE WHEN c.mask <= 0 THEN 0 ELSE least(floor(ln(c.mask)), 19) END)::INTEGER AS slot
  FROM clean_edges c JOIN degrees d USING (user_id) WHERE d.degree BETWEEN 8 AND 1000),
hub_sizes AS (SELECT friend_id, mask, count(*)::BIGINT AS size FROM members GROUP BY 1, 2),
kept_members AS (
  SELECT m.* FROM members m JOIN hub_sizes h USING (friend_id, mask)
  WHERE h.size BETWEEN 2 AND 2000),
pair_rows AS (
  SELECT a.friend_id AS hub_id, a.mask, a.user_id AS person1, b.user_id AS person2, a.slot
  FROM kept_members a JOIN kept_members b
    ON a.friend_id = b.friend_id AND a.mask = b.mask AND a.user_id < b.user_id),
pair_counts AS (
  SELECT person1, person2, {SLOT_COUNTS} AS slot_counts, count(*)::BIGINT AS common_friends
  FROM pair_rows GROUP BY 1, 2),
candidates AS (
  SELECT *, (person1 % 107)::INTEGER AS shard FROM pair_counts WHERE common_friends > 8),
positives AS (
  SELECT c.user_id AS person1, c.friend_id AS person2, 1.0::DOUBLE AS label
  FROM clean_edges c WHERE c.friend_id > c.user_id AND c.friend_id IN (SELECT user_id FROM core)),
labelled AS (
  SELECT c.*, coalesce(p.label, 0.0)::DOUBLE AS label
  FROM candidates c LEFT JOIN positives p USING (person1, person2)),
target_pairs AS (SELECT * FROM candidates WHERE person1 % 11 = 7 OR person2 % 11 = 7),
open_pairs AS (
  SELECT t.* FROM target_pairs t
  WHERE NOT EXISTS (SELECT 1 FROM positives p WHERE p.person1 = t.person1 AND p.person2 = t.person2)),
directed AS (
  SELECT person1 AS user_id, person2 AS candidate_id, common_friends::DOUBLE AS score FROM open_pairs
  UNION ALL
  SELECT person2, person1, common_friends::DOUBLE FROM open_pairs),
cf_recs AS (
  SELECT user_id, candidate_id, score, rank FROM (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, candidate_id))::INTEGER AS rank
    FROM directed WHERE user_id % 11 = 7) WHERE rank <= 100)
"""

# Threshold curve of the common-friend score over the labelled candidates.
CURVE = """
scored AS (SELECT common_friends::DOUBLE AS score, label FROM labelled),
per_score AS (
  SELECT score, count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label <> 1.0) AS neg
  FROM scored GROUP BY score),
totals AS (SELECT sum(pos) AS P, sum(neg) AS N FROM per_score),
cum AS (
  SELECT s.score, s.pos, s.neg,
         (SELECT sum(pos) FROM per_score q WHERE q.score >= s.score)::BIGINT AS tp,
         (SELECT sum(neg) FROM per_score q WHERE q.score >= s.score)::BIGINT AS fp,
         t.P, t.N
  FROM per_score s, totals t),
curve AS (
  SELECT score AS threshold, tp, fp,
         tp::DOUBLE / (tp + fp) AS precision,
         CASE WHEN P > 0 THEN tp::DOUBLE / P END AS recall,
         CASE WHEN tp > 0 THEN 2.0 * tp / (2.0 * tp + (P - tp) + fp) ELSE 0.0 END AS f1,
         CASE WHEN tp > 0 THEN 5.0 * tp / (5.0 * tp + 4.0 * (P - tp) + fp) ELSE 0.0 END AS f_beta
  FROM cum),
best AS (SELECT threshold, f_beta FROM curve ORDER BY f_beta DESC, threshold DESC LIMIT 1)
"""

# Clean profiles: the largest attribute tuple per user, null location/region as 0.
PROFILES = """
ranked_profiles AS (
  SELECT *, row_number() OVER (
    PARTITION BY user_id
    ORDER BY age DESC NULLS LAST, acc_create DESC NULLS LAST, sex DESC NULLS LAST,
             country DESC NULLS LAST, location DESC NULLS LAST, region DESC NULLS LAST,
             age_class DESC NULLS LAST, create_class DESC NULLS LAST,
             create_year DESC NULLS LAST, birth_year DESC NULLS LAST) AS rn
  FROM profiles),
clean_profiles AS (
  SELECT user_id, age, acc_create, sex, country, coalesce(location, 0) AS location,
         coalesce(region, 0) AS region, age_class, create_class, create_year, birth_year
  FROM ranked_profiles WHERE rn = 1)
"""

FEATURES = """
pair_attrs AS (
  SELECT l.person1, l.person2, l.label, l.common_friends, l.slot_counts,
         a.user_id IS NOT NULL AS profiled1, b.user_id IS NOT NULL AS profiled2,
         coalesce(a.age, 0) AS age1, coalesce(b.age, 0) AS age2,
         coalesce(a.acc_create, 0) AS acc_create1, coalesce(b.acc_create, 0) AS acc_create2,
         coalesce(a.sex, 0) AS sex1, coalesce(b.sex, 0) AS sex2,
         coalesce(a.country, 0) AS country1, coalesce(b.country, 0) AS country2,
         coalesce(a.location, 0) AS location1, coalesce(b.location, 0) AS location2,
         coalesce(a.region, 0) AS region1, coalesce(b.region, 0) AS region2,
         coalesce(a.age_class, 0) AS age_class1, coalesce(b.age_class, 0) AS age_class2,
         coalesce(a.create_class, 0) AS create_class1, coalesce(b.create_class, 0) AS create_class2,
         coalesce(a.create_year, 0) AS create_year1, coalesce(b.create_year, 0) AS create_year2,
         coalesce(a.birth_year, 0) AS birth_year1, coalesce(b.birth_year, 0) AS birth_year2
  FROM labelled l
  LEFT JOIN clean_profiles a ON a.user_id = l.person1
  LEFT JOIN clean_profiles b ON b.user_id = l.person2),
pair_features AS (
  SELECT person1, person2, label, common_friends, slot_counts,
         abs(age1 - age2)::DOUBLE AS age_diff,
         (sex1 = sex2)::DOUBLE AS same_sex,
         (country1 = country2)::DOUBLE AS same_country,
         (location1 = location2)::DOUBLE AS same_location,
         (region1 = region2)::DOUBLE AS same_region,
         abs(acc_create1 - acc_create2)::DOUBLE AS acc_create_diff,
         (age_class1 = age_class2)::DOUBLE AS same_age_class,
         (create_class1 = create_class2)::DOUBLE AS same_create_class,
         (acc_create1 = acc_create2)::DOUBLE AS same_acc_create,
         (age1 = age2)::DOUBLE AS same_age,
         (create_year1 = create_year2)::DOUBLE AS same_create_year,
         (birth_year1 = birth_year2)::DOUBLE AS same_birth_year
  FROM pair_attrs)
"""

PROFILE_FEATURE_LIST = (
    "age_diff, same_sex, same_country, same_location, same_region, acc_create_diff, "
    "same_age_class, same_create_class, same_acc_create, same_age, same_create_year, same_birth_year"
)

# Per truth user measures of the common-friend lists.
HITS = """
truth_n AS (SELECT user_id, count(*)::BIGINT AS truth FROM held_out_links GROUP BY 1),
listed AS (SELECT user_id, count(*)::BIGINT AS listed FROM cf_recs GROUP BY 1),
hits AS (
  SELECT r.user_id, count(*)::BIGINT AS hits, min(r.rank)::INTEGER AS best_rank,
         sum(1.0 / log2(r.rank + 1)) AS dcg
  FROM cf_recs r JOIN held_out_links h ON h.user_id = r.user_id AND h.friend_id = r.candidate_id
  GROUP BY 1),
per_user AS (
  SELECT t.user_id, t.truth, coalesce(l.listed, 0)::BIGINT AS listed,
         coalesce(h.hits, 0)::BIGINT AS hits, h.best_rank,
         coalesce(h.dcg, 0.0) / list_sum(list_transform(range(1, least(t.truth, 100) + 1),
                                                         lambda r: 1.0 / log2(r + 1))) AS ndcg
  FROM truth_n t LEFT JOIN listed l USING (user_id) LEFT JOIN hits h USING (user_id))
"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",\n".join(p.strip() for p in parts) + "\n"
