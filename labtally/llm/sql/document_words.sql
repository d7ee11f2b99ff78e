-- Each document with the list of its words.
SELECT *, regexp_extract_all(ifnull(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
