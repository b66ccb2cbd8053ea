lexicon_flags AS (
  SELECT lemma AS word, bool_or(pos = 'adj') AS adj, bool_or(pos = 'adv') AS adv,
    bool_or(pos = 'verb') AS verb, bool_or(pos = 'noun') AS noun
  FROM lexicon GROUP BY lemma
)
