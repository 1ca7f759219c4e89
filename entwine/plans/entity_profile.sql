-- Researcher rows reduced to id, name, a ' | '-joined profile text and a type tag.
SELECT DISTINCT ON (record_id) record_id, researcher_id, name AS entity_name,
  concat_ws(' | ', position, department, expertise, highest_qualification) AS text_features,
  'researcher' AS type
FROM faculty
