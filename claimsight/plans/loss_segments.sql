-- The 50 segments of one to three traits that lose most beyond their share of the premium.
WITH rows AS (
  SELECT p.premium_amount AS premium, coalesce(l.loss, 0) AS loss,
         'product=' || nullif(product_type, '') AS a, 'state=' || nullif(upper(trim(state)), '') AS b,
         'credit=' || CASE WHEN credit_score > 299 AND credit_score <= 500 THEN '300-500' WHEN credit_score > 500 AND credit_score <= 600 THEN '501-600'
           WHEN credit_score > 600 AND credit_score <= 700 THEN '601-700' WHEN credit_score > 700 AND credit_score <= 800 THEN '701-800'
           WHEN credit_score > 800 AND credit_score <= 851 THEN '801-850' END AS c,
         'age=' || CASE WHEN age > 17 AND age <= 25 THEN '18-25' WHEN age > 25 AND age <= 35 THEN '26-35' WHEN age > 35 AND age <= 45 THEN '36-45'
           WHEN age > 45 AND age <= 55 THEN '46-55' WHEN age > 55 AND age <= 65 THEN '56-65' WHEN age > 65 AND age <= 100 THEN '65+' END AS d,
         'occupation=' || nullif(lower(trim(occupation)), '') AS e
  FROM policies p
  JOIN (SELECT *, 2026 - year(date_of_birth) AS age FROM customers WHERE _deleted IS NOT TRUE) c USING (customer_id)
  LEFT JOIN (SELECT policy_id, sum(approved_amount) AS loss FROM claims WHERE _deleted IS NOT TRUE GROUP BY policy_id) l USING (policy_id)
  WHERE p._deleted IS NOT TRUE
), total AS (
  SELECT CAST(sum(loss) AS DECIMAL(38, 2)) AS l, CAST(sum(premium) AS DECIMAL(38, 2)) AS p FROM rows
), cubed AS (
  SELECT a, b, c, d, e, grouping(a, b, c, d, e) AS g, count(*) AS policies, sum(premium) AS premium, sum(loss) AS losses
  FROM rows GROUP BY CUBE (a, b, c, d, e)
), segments AS (
  SELECT concat_ws('|', a, b, c, d, e) AS segment, policies, premium, losses,
         CAST(losses * 100 AS HUGEINT) * CAST(p * 100 AS HUGEINT) - CAST(premium * 100 AS HUGEINT) * CAST(l * 100 AS HUGEINT) AS gap,
         CAST(p * 100 AS HUGEINT) AS per
  FROM cubed, total
  WHERE bit_count(g) BETWEEN 2 AND 4 AND policies >= 30
    AND (a IS NOT NULL)::INT + (b IS NOT NULL)::INT + (c IS NOT NULL)::INT + (d IS NOT NULL)::INT + (e IS NOT NULL)::INT = 5 - bit_count(g)
), ranked AS (
  SELECT segment, policies, CAST(premium AS DECIMAL(38, 2)) AS premium, CAST(losses AS DECIMAL(38, 2)) AS losses,
         CAST(CAST((2 * gap + per) // (2 * per) AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(38, 2)) AS excess_loss
  FROM segments WHERE gap > 0
)
SELECT CAST(row_number() OVER (ORDER BY excess_loss DESC, segment) AS INTEGER) AS rank, * FROM ranked WHERE excess_loss > 0 ORDER BY rank LIMIT 50
