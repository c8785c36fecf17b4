SELECT word, count(*) AS word_count
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents)
GROUP BY word
