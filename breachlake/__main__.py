from breachlake.cli import main

raise SystemExit(main())
