texts AS (
  SELECT c.review_score, list_distinct(list_transform(
           regexp_extract_all(coalesce(n.review_comment_title, ''), '\p{L}[\p{L}\p{M}]*')
           || regexp_extract_all(coalesce(n.review_comment_message, ''), '\p{L}[\p{L}\p{M}]*'), lambda w: lower(w))) AS words
  FROM clean_order_reviews c
  JOIN (SELECT * FROM na_order_reviews WHERE review_id <> '' AND order_id <> ''
        QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY _ord) = 1) n ON c.review_id = n.review_id
),
spoken AS (SELECT * FROM texts WHERE len(words) > 0),
counts AS (SELECT review_score, word, count(*) AS n FROM (SELECT review_score, unnest(words) AS word FROM spoken) GROUP BY 1, 2)
SELECT c.review_score, c.word, c.n AS n_reviews, c.n / s.n AS share,
       (c.n / s.n) / (sum(c.n) OVER (PARTITION BY c.word) / (SELECT count(*) FROM spoken)) AS lift
FROM counts c JOIN (SELECT review_score, count(*) AS n FROM spoken GROUP BY 1) s ON c.review_score IS NOT DISTINCT FROM s.review_score
