-- Mentions and glued URLs replaced by a space, white space runs collapsed, ends trimmed.
SELECT post_id,
  trim(regexp_replace(
    regexp_replace(text, '@[A-Za-z0-9]+|[^0-9A-Za-z \t][\pL\pN_]+://[^\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+', ' ', 'g'),
    '[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x1c-\x1f]+', ' ', 'g'), ' ') AS clean
FROM status_posts WHERE text IS NOT NULL
