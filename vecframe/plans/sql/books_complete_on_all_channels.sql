WITH ticks AS (SELECT channel, max(ts) FILTER (op = 'tick') AS ts FROM book_messages GROUP BY channel),
reached AS (SELECT CASE WHEN count(*) = count(ts) THEN min(ts) END AS as_of FROM ticks),
counted AS (SELECT DISTINCT m.*, as_of FROM book_messages m, reached
  WHERE op IN ('insert', 'delete') AND book_id IS NOT NULL AND ts <= as_of),
latest AS (SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY ts DESC, seq DESC, channel DESC) = 1)
SELECT book_id, ts, book_intro, book_title, as_of FROM latest WHERE op = 'insert'
