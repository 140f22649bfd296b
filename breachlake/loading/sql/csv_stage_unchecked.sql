-- uses: unchecked_fields AS split_lines, named_fields
SELECT * FROM named_fields
