-- Per lab item and unit: results, the unit's share of the item's results, distinct units per item.
WITH l AS (
  SELECT DISTINCT row_id, itemid, valueuom FROM labevents
), u AS (
  SELECT itemid, valueuom, count(*)::BIGINT AS results FROM l GROUP BY itemid, valueuom
), i AS (
  SELECT itemid, sum(results) AS item_results, count(valueuom)::BIGINT AS units FROM u GROUP BY itemid
)
SELECT u.itemid, d.label, u.valueuom, u.results, u.results::DOUBLE / i.item_results AS share, i.units
FROM u JOIN i USING (itemid) LEFT JOIN d_labitems d USING (itemid)
