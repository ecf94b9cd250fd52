SELECT * FROM connections WHERE tombstone IS NOT TRUE
