-- Ancestor/descendant pairs of dotted category paths with events under the ancestor.
WITH codes AS (
  SELECT category_code, count(*) AS n FROM behavior_log WHERE category_code IS NOT NULL GROUP BY 1),
pre AS (
  SELECT array_to_string(string_split(category_code, '.')[1:i], '.') AS ancestor, n
  FROM codes, range(1, len(string_split(category_code, '.')) + 1) t(i)),
under AS (SELECT ancestor, sum(n)::BIGINT AS events FROM pre GROUP BY 1),
pairs AS (
  SELECT array_to_string(string_split(u.ancestor, '.')[1:i], '.') AS ancestor, u.ancestor AS descendant,
         CAST(len(string_split(u.ancestor, '.')) - i AS INTEGER) AS depth_gap
  FROM under u, range(1, len(string_split(u.ancestor, '.')) + 1) t(i))
SELECT p.ancestor, p.descendant, p.depth_gap, u.events FROM pairs p JOIN under u ON u.ancestor = p.ancestor
