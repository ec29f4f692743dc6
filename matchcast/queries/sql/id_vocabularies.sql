-- uses: identity_tokens
SELECT domain, token, (row_number() OVER (PARTITION BY domain ORDER BY token) + 1)::INT AS idx FROM identity_tokens
UNION ALL SELECT unnest(['team', 'qb', 'coach']), '<PAD>', 0
UNION ALL SELECT unnest(['team', 'qb', 'coach']), '<UNK>', 1
