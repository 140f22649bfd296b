-- uses: user_history_report
SELECT unnest(['base', 'por_usuario']) AS diseno, * FROM user_history_report
