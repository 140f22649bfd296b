-- uses: exposure_detail_view
SELECT * FROM exposure_detail_view WHERE codigo_usuario = 'US-002823'
