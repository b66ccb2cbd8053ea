-- uses: lines_distinct line_kinds
SELECT line_id, received_at, kind AS reason, line FROM line_kinds WHERE kind <> 'post'
