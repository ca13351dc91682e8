-- The documents with A-Z in lower case, and the CRC-32 of their id, worked out bit by bit.
SELECT doc_id, source, coalesce(text, '') AS text,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
    xor(4294967295, list_reduce(
        [4294967295] || flatten([[ascii(digit), 0, 0, 0, 0, 0, 0, 0] FOR digit IN string_split(doc_id::VARCHAR, '')]),
        lambda state, byte: xor(xor(state, byte) >> 1, (xor(state, byte) & 1) * 3988292384)
    )) AS crc
FROM documents
