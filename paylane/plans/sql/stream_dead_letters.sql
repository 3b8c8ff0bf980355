-- Dead letters of the whole feed read as a stream (redeliveries fail again under their own seq).
SELECT * FROM ({{dead_letters}})
