-- include: _change_events.sql
SELECT * FROM x
